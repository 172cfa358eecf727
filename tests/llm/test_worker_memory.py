"""Python workers must not keep the memory of batches they are done with."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa

from riskroll.llm.storage import release_memory, releasing


def resident() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_memory_of_earlier_batches_is_given_back():
    texts = ["x" * 2000] * 10_000
    for batch in releasing(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]) for _ in range(5)):
        assert len(batch) == 10_000
    del batch
    after = resident()
    release_memory()
    assert after - resident() < 10_000_000


def test_memory_of_texts_is_given_back_though_some_stay():
    texts = [f"{i}" + "x" * 2000 for i in range(100_000)]
    kept = texts[::1000]
    del texts
    before = resident()
    release_memory()
    assert before - resident() > 100_000_000 and len(kept) == 100

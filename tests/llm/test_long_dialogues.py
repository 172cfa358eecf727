"""Long dialogues stay in one piece, with all that was said."""

from __future__ import annotations

from riskroll.llm import perspectives


def test_long_dialogues_stay_whole(spark):
    # Invented turns: one shared number, and a dialogue without turn numbers.
    turns = [(1, i, "ann", f"{i:04}") for i in range(256)] + [(1, 100, "ann", "0100b")]
    turns += [(2, None, "ann", f"{i:04}") for i in range(600)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rows = sorted(perspectives.perspectives(frame).collect(), key=lambda r: r.conv_id)
    assert [(r.conv_id, r.n_turns) for r in rows] == [(1, 257), (2, 600)]
    said = [(r.conv_id, r.text[m.start : m.end].removesuffix("<|im_end|>")) for r in rows for m in r.mask]
    assert said == sorted((conv, text) for conv, _, _, text in turns)

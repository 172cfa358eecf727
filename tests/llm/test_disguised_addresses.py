"""Disguised addresses are found whatever else the text says."""

from __future__ import annotations

import pytest

from riskroll.llm import personal_data


@pytest.mark.parametrize("rest", ["", " we met (at noon) [dot]"])
@pytest.mark.parametrize("address", ["bob[@]corp[.]com", "bob{at}corp.com", "bob<at>corp.com", "bob ( AT ) corp{.}com", "bob@corp dot com"])
def test_signs_in_brackets_are_always_read(address, rest):
    # Invented addresses.
    assert personal_data.find_spans(address + rest) == [("email", 0, len(address), False)]

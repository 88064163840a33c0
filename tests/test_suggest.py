"""Terms suggested for labels that training has not seen."""

from __future__ import annotations

import hashlib

from termsmith.operators.suggest import suggest_for_held_out


def bucket(label: str) -> int:
    return int.from_bytes(hashlib.sha1(label.encode()).digest()[:8], "little") % 10


def ending(label: str, held_out: bool) -> str:
    """The label with full stops added until it is held out, or until it is not; they are no words."""
    while (bucket(label) == 0) != held_out:
        label += "."
    return label


def test_longest_run_of_words_decides_even_in_very_long_labels(spark):
    known = {"Fever": ["T:1"], "yellow fever": ["T:2", "T:3"], "Yellow  FEVER": ["T:3"], "heart rate": ["T:4"], "rate": ["T:9"], "pulse": ["T:9"]}
    rows = [(ending(label, False), term) for label, terms in known.items() for term in terms]
    # Made up for the test: a pasted description of 30,000 words after a known label.
    pasted = "heart rate " + " ".join(f"word{i}" for i in range(29_998))
    asked = {"fever (early onset)": ("T:1", 1 / 3), "acute yellow fever": ("T:3", 2 / 3), pasted: ("T:4", 2 / 30_000), "unheard of": ("T:3", 0.0), "?": ("T:3", 0.0)}
    expected = {ending(label, True): answer for label, answer in asked.items()}
    mappings = spark.createDataFrame(rows + [(label, "T:8") for label in expected], "subject_label string, object_id string")
    found = {r.subject_label: (r.predicted_object_id, r.score) for r in suggest_for_held_out(mappings).collect()}
    assert found == expected

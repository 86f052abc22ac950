"""Adaptive quality limits move steadily from the language's range to the source's own."""

from __future__ import annotations

from lagscope.llm.quality_rules import MARGINS, adaptive_limits


def limits_of_small_source(spark, texts: int) -> float:
    """Upper word-length limit of a source with `texts` short-worded texts beside a large one."""
    measures = {c: 0.0 for c in MARGINS}
    rows = [{"lang": "x", "source": "large", "word_length": 8.0, **measures}] * 4000
    rows += [{"lang": "x", "source": "small", "word_length": 4.0, **measures}] * texts
    limits = adaptive_limits(spark.createDataFrame(rows)).where("source = 'small'")
    return limits.first()["most_word_length"]


def test_limits_have_no_jump_in_group_size(spark):
    found = [limits_of_small_source(spark, n) for n in (1, 50, 199, 200, 201, 900)]
    assert found == sorted(found, reverse=True)
    assert found[0] > 8.9 and found[-1] < 6
    assert max(found[2] - found[3], found[3] - found[4]) < 0.02

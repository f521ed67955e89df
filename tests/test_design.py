"""The fitted design on small made-up visitors."""

from __future__ import annotations

from visitscore.plans.design import fit_design

SCHEMA = ("clientId string, has_converted int, youtube int, medium string, campaign string, gone string, pages double, "
          "twice double, depth double, zero int, count_hit long")


def visitors(count):
    """Mediums a, b, c, then rarer d and the placeholder; a campaign per visitor; ``twice`` repeats ``pages``."""
    medium = ["a"] * 20 + ["b"] * 15 + ["c"] * 10 + ["d"] * 5 + ["(not set)"] * 10
    return [(f"v{i}", i % 2, 1, medium[i], f"k{i}", "x" if i < 30 else None, float(i % 7), 2.0 * (i % 7),
             None if i % 10 == 0 else float((-1) ** i), 0, 100 if i % 3 == 0 else 1) for i in range(count)]


def test_steps_and_later_rows(spark):
    design = fit_design(spark.createDataFrame(visitors(60), SCHEMA))
    assert design.feature_names == ["count_hit", "depth", "zero", "medium_a", "medium_b", "medium_c"]
    later = [("new", None, 1, "unseen", "k", None, 5.0, 1.0, None, 3, 70), ("old", 1, 1, "b", "k", None, 5.0, 1.0, 2.0, None, 2)]
    new, old = design.transform(spark.createDataFrame(later, SCHEMA)).collect()
    depths = [float((-1) ** i) for i in range(60) if i % 10]
    assert new.features[0] == 1 and abs(new.features[1] - sum(depths) / len(depths)) < 1e-12
    assert new.features[2:] == [3, 0, 0, 0] and new.has_converted is None
    assert old.features[:2] == [0, 2] and old.features[2] != old.features[2] and old.features[3:] == [0, 1, 0]
    assert old.feature_names == design.feature_names

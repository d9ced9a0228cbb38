"""Boundary cases of the board arithmetic and display rules, on small made-up rows."""

from courtline.operators.markets import present_edges
from courtline.operators.reports import finalize_projections


def test_finalize_rounds_half_to_even_and_sums_before_rounding(spark):
    raw = spark.createDataFrame([("a", 0.125, 0.0, 0.0), ("b", 25.484, 4.284, 5.704), ("c", -3.0, None, float("nan")),
                                 ("d", 1.015, 2.0, 3.0)], "Name string, raw_PTS double, raw_REB double, raw_AST double")
    out = {r["Name"]: r for r in finalize_projections(raw).collect()}
    assert out["a"]["PTS"] == 0.12
    # 25.484 + 4.284 + 5.704 = 35.472 -> 35.47, while the rounded parts would add to 35.46.
    assert (out["b"]["PTS"], out["b"]["REB"], out["b"]["AST"], out["b"]["PRA"]) == (25.48, 4.28, 5.7, 35.47)
    assert "c" not in out  # negative, null and NaN all clamp to 0, and an all-zero row is dropped
    assert out["d"]["PTS"] == 1.01  # 1.015 is stored just below the half, as NumPy rounds it


def test_present_edges_formats_and_labels(spark):
    edges = spark.createDataFrame([("p", "b", 12.345, 10.5, 1.845, 1), ("q", "b", None, 7.0, None, None),
                                   ("r", "b", 2.675, 3.0, -0.325, 0)],
                                  "player string, bookmaker string, projection double, line double, "
                                  "difference double, recommendation int")
    out = {r["player"]: r for r in present_edges(edges).collect()}
    assert (out["p"]["projection"], out["p"]["difference"], out["p"]["label"]) == ("12.35", "1.85", "OVER")
    assert (out["q"]["projection"], out["q"]["label"]) == ("0.00", "UNDER")
    assert (out["r"]["projection"], out["r"]["difference"], out["r"]["label"]) == ("2.68", "-0.33", "UNDER")

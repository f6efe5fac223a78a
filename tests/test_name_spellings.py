"""Names that differ only in case, accents or spacing are one group; anything else stays apart."""

from matchlens.operators.names import name_spelling_groups


def test_groups_by_plain_spelling(spark):
    # Invented names; the second Grêmio is written with a combining accent.
    rows = (
        [("Gr\u00eamio", "José  Silva", "win")] * 2
        + [("Gre\u0302mio", "jose\u00a0silva ", "loss")]
        + [("GREMIO", None, "win"), ("Gremio B", " ", "draw"), ("Beta", "\u00a0", "draw")]
    )
    got = name_spelling_groups(spark.createDataFrame(rows, "team string, coach string, result string")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("coach", "José  Silva", ["José  Silva", "jose\u00a0silva "], 3, 2),
        ("team", "Gr\u00eamio", ["GREMIO", "Gre\u0302mio", "Gr\u00eamio"], 4, 3),
    ]

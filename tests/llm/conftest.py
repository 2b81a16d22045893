import pytest


@pytest.fixture()
def odd_docs(spark):
    """Invented documents with null, empty and repeated rows, and columns whose names operators use themselves."""
    clean = "The first line says something plain. It goes on for a while, and then it ends here as lines do."
    other = "Quite another text follows in this place, with words of its own that nobody else has written so far today."
    rows = [
        (1, clean, "en", "a", 1, "x"),
        (2, clean, "en", "a", 1, "x"),
        (3, None, None, None, None, None),
        (4, "", "en", "b", 0, "x"),
        (None, other, "en", "b", 5, "x"),
        (5, "word " * 40_000, "en", "a", 9, "x"),
        (6, other + " And more, so that the two differ in what comes last of all.", "en", None, 3, "x"),
        (6, other + " And more, so that the two differ in what comes last of all.", "en", None, 3, "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string").selectExpr(
        "*", "kept as size", "kept as copies", "kept as content", "kept as fingerprint", "kept as copy"
    )

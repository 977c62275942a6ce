import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, score string"
LINE = "this line of boilerplate is shared by several documents"


@pytest.fixture(scope="session")
def rows():
    """Texts made up for the tests: nulls, empty and blank texts, copies, near
    copies, a very long text, repeated rows and rows without an id."""
    base = [f"word{number}" for number in range(100)]
    near = [*base[:50], "changed", *base[51:]]
    texts = [
        (1, " ".join(base)),
        (2, " ".join(near)),
        (3, " ".join(base).upper()),
        (4, None),
        (5, ""),
        (6, " \t\n "),
        (7, f"first\n{LINE}\nlast"),
        (8, f"  {LINE.title()}\t\nother\n{LINE}"),
        (9, "only three words"),
        (10, "Only three WORDS"),
        (11, " ".join(f"é{number}" for number in range(30_000))),
        (12, " ".join(f"other{number}" for number in range(60))),
        (12, " ".join(f"other{number}" for number in range(60))),
        (None, "a row without an id and with some words"),
        (13, f"{LINE}\n\nend"),
    ]
    sources = ["web", "books", None]
    return [(key, text, "en", sources[at % 3], 0, "old", "old") for at, (key, text) in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("nothing") / "documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)

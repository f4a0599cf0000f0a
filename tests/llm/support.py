"""Test data builders and assertion helpers for document DataFrames."""

from pyspark.sql.functions import lit

LONG_TEXT = " ".join(f"w{n * n % 50021}" for n in range(60_000))

# Nulls in every column, empty, blank and very long texts, a duplicate row and an id with two texts.
EDGE_CASE_ROWS = [
    (1, "plain words in one ordinary line that is long enough to be kept.", "en", "a"),
    (2, None, None, None),
    (3, "", "en", "a"),
    (4, " \n\t", "de", None),
    (None, "a text without an id", "en", "b"),
    (5, "the same row twice", "en", "b"),
    (5, "the same row twice", "en", "b"),
    (6, "one id", "fr", "a"),
    (6, "with two téxts 😀", "fr", "a"),
    (7, LONG_TEXT, "en", "a"),
]

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    *"row key place digest found result rank label count term lines words statistics".split(),
    *"edits host own mentions fingerprint _key_digest _word _bits odd.name".split(),
]


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def make_edge_case_documents(spark, *output_columns):
    """Create a DataFrame of EDGE_CASE_ROWS with internal and output columns preset to "extra"."""
    docs = spark.createDataFrame(
        EDGE_CASE_ROWS, "doc_id bigint, text string, lang string, source string"
    )
    extra_columns = {
        name: lit("extra") for name in [*INTERNAL_COLUMN_NAMES, *output_columns]
    }
    return docs.coalesce(2).withColumns(extra_columns)


def collect_sorted_by_id(df):
    """Collect the rows and sort them by `doc_id`, nulls first."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is not None, row.doc_id))


def assert_passed_through(rows):
    """Assert that rows match EDGE_CASE_ROWS, with extra columns intact and unique column names."""
    actual = [(row.doc_id, row.text, row.lang, row.source) for row in rows]
    assert sorted(actual, key=repr) == sorted(EDGE_CASE_ROWS, key=repr)
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert len(set(rows[0].__fields__)) == len(rows[0])

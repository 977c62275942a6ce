"""A small hand-made catalog export, and raw export frames of any rows."""

from marquee.spec import RAW_COLUMNS

# A small hand-made catalog export. Ids 1-6 pass every test; ids 7-13 each
# fail exactly one, in the order the tests are applied.
GOLDEN = [
    ("1", "Amber Road", "8.0", "Released", "2000-01-01", "100", "100", "10", "/1.jpg", "en", 'A "long", dry trip', "Action, Drama", "Northland"),
    ("2", "Amber Road II", "6.0", "Released", "2010-01-01", "200", "100", "20", "/2.jpg", "en", "Sequel", "Action, Drama", "Northland"),
    ("3", "Blue Hour", "8.0", "Released", "2000-06-01", "100", "100", "10", "/3.jpg", "en", "Swapped tags", "Drama, Action", "Northland"),
    ("4", "Amber Road", "4.0", "Released", "2020-01-01", "0", "100", "30", "/4.jpg", "fr", "Remake", "Drama", "Southland"),
    ("5", "100% Quiet", "7.25", "Released", "2005-01-01", "400", "100", "50", "/5.jpg", None, None, None, None),
    ("6", "Amber Road", "8.0", "Released", "2000-12-31", "100", "100", "10", "/6.jpg", "EN", "Twin of 1", "action, drama", "Northland"),
    ("7", "Unrated", "0", "Released", "2000-01-01", "1", "90", "1", "/7.jpg", "en", "x", "Drama", "Northland"),
    ("8", "Lowercase", "5", "released", "2000-01-01", "1", "90", "1", "/8.jpg", "en", "x", "Drama", "Northland"),
    ("9", "Bad Date", "5", "Released", "2000-02-30", "1", "90", "1", "/9.jpg", "en", "x", "Drama", "Northland"),
    ("10", "Bad Revenue", "5", "Released", "2000-01-01", "abc", "90", "1", "/10.jpg", "en", "x", "Drama", "Northland"),
    ("11", "No Runtime", "5", "Released", "2000-01-01", "1", None, "1", "/11.jpg", "en", "x", "Drama", "Northland"),
    ("12", "Unknown", "5", "Released", "2000-01-01", "1", "90", "0", "/12.jpg", "en", "x", "Drama", "Northland"),
    ("13", "No Poster", "5", "Released", "2000-01-01", "1", "90", "1", None, "en", "x", "Drama", "Northland"),
]
GOLDEN_COLUMNS = (
    "id", "title", "vote_average", "status", "release_date", "revenue", "runtime", "popularity",
    "poster_path", "original_language", "overview", "genres", "production_countries",
)


def raw_frame(spark, rows, columns=GOLDEN_COLUMNS):
    """A raw export frame with all 19 text columns; columns not given are null."""
    full = []
    for row in rows:
        values = dict(zip(columns, row))
        full.append(tuple(values.get(c) for c in RAW_COLUMNS))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    return spark.createDataFrame(full, schema)

"""Writers for reports and interchange files.

Every writer takes the output folder and a save ``mode``.  The default refuses to write
into an existing folder; pass ``mode="overwrite"`` to replace an earlier run's output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# CSV options that keep text exactly: doubled inner quotes, no trimming of spaces.
CSV_EXACT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# A file whose fields may hold line breaks is read by one task, so no file grows with the table.
ROWS_PER_FILE = 500_000


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, one object per row."""
    df.write.mode(mode).json(path)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = False,
    mode: str = "errorifexists",
    compression: str = "none",
) -> None:
    """Delimited text; fields holding the separator or a quote are quoted with doubled
    inner quotes, nulls are empty fields and empty text is written as ``""``.  A file holds
    ``ROWS_PER_FILE`` rows at most.  ``compression`` may name a codec such as ``gzip``, which
    readers recognise by the file name."""
    (
        df.write.mode(mode)
        .options(**CSV_EXACT)
        .option("sep", sep)
        .option("header", "true" if header else "false")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("compression", compression)
        .csv(path)
    )


def write_merged_csv(
    df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none"
) -> None:
    """The merged table as semicolon-separated text with a header line."""
    write_csv(df, path, sep=";", header=True, mode=mode, compression=compression)


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Tab-separated report lines without header."""
    write_csv(df, path, sep="\t", header=False, mode=mode)


def write_text(df: DataFrame, line_col: str, path: str, mode: str = "errorifexists") -> None:
    """One rendered line per row, one file per partition."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def write_text_file(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A single text file holding the one string column of ``df`` in its order.

    Only for reports whose size is bounded independently of the input rows (one line per
    industry-year, per trend group, ...): the lines pass through one writing task.
    """
    (col,) = df.columns
    df.select(F.col(col).alias("value")).coalesce(1).write.mode(mode).text(path)

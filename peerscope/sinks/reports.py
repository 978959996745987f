"""Text reports with one line per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit, replace

from peerscope.sinks.batches import Batch, append_batch

CONSOLE = "-"


def format_report_lines(
    df: DataFrame, template: str, *columns: Column | str
) -> DataFrame:
    """Format each row with a printf template, escaping line breaks to keep it on one line."""
    line = format_string(template, *columns)
    for character, escape in (("\r", r"\r"), ("\n", r"\n")):
        line = replace(line, lit(character), lit(escape))
    return df.select(line.alias("line"))


def write_report(lines_df: DataFrame, target: str, batch: Batch | None = None) -> None:
    """Append lines to a directory of text files, or print them if ``target`` is ``CONSOLE``.

    Executors write the files. Console output is for monitoring and collects one partition at a time.
    """
    if target == CONSOLE:
        for row in lines_df.toLocalIterator():
            print(row.line)
    elif batch is None:
        lines_df.write.mode("append").text(target)
    else:
        append_batch(lines_df, target, batch, "text")

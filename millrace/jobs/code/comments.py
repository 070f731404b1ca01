"""Extract comments from Java source files."""

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.columns import as_struct_type
from millrace.jobs.code.files import FILE_KEY, load_java_files
from millrace.operators.custom import flat_map

COMMENT_SCHEMA = "repo_name string, file_path string, comment_no int, line_no int, comment_text string, needs_help boolean"

# Also match literals so comment markers inside them are ignored. An unterminated literal stops at the end of its line.
LITERAL_OR_COMMENT_PATTERN = re.compile(
    r"""  "(?:\\.?|[^"\\\n])*+"?
        | '(?:\\.?|[^'\\\n])*+'?
        | (?P<comment> //.* | /\*(?s:.*?)(?:\*/|\Z) )""",
    re.VERBOSE,
)


def comments_of(file: tuple) -> Iterator[tuple]:
    """Yield a row matching `COMMENT_SCHEMA` for each comment in a file."""
    content = file.file_content
    line_no = 1
    prev_offset = 0
    comments = (
        match
        for match in LITERAL_OR_COMMENT_PATTERN.finditer(content)
        if match["comment"]
    )
    for comment_no, match in enumerate(comments, start=1):
        line_no = line_no + content.count("\n", prev_offset, match.start())
        prev_offset = match.start()
        text = match["comment"].removesuffix("\r")
        yield file.repo_name, file.file_path, comment_no, line_no, text, "TODO" in text or "FIXME" in text


def source_comments(
    spark: SparkSession,
    data_dir: str,
    expand: Callable[[tuple], Iterable[tuple]] = comments_of,
    schema: str = COMMENT_SCHEMA,
) -> DataFrame:
    """Flat-map each distinct Java file to rows. By default, extract comments and flag those with TODO or FIXME."""
    columns = as_struct_type(schema).names

    def expand_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [row for file in pdf.itertuples(index=False) for row in expand(file)],
            columns=columns,
        )

    files = (
        load_java_files(spark, data_dir)
        .where("file_content IS NOT NULL")
        .dropDuplicates(FILE_KEY)
    )
    return flat_map(files, expand_batch, schema)

"""CSV files whose columns stand in different orders, each bound by its own header."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

# Headers are one short read each; in turn they would wait for the store.
READERS = 16
# Writes text as it is: quotes doubled, line breaks and outer spaces kept, empty text quoted and NULL not.
WRITE_EXACT_TEXT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reads it back. Spark takes text that equals its mark for NULL as NULL, so the mark is one that no text has.
READ_EXACT_TEXT = WRITE_EXACT_TEXT | {"nullValue": "\0"}


def _first_line(spark: SparkSession, file: str) -> str:
    """The first line of a file in any store and compression that Spark reads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        content = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(content, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def read_by_header(spark: SparkSession, path: str, options: Mapping[str, str]) -> list[DataFrame]:
    """One frame of text columns for each distinct header among the files of ``path``."""
    reader = spark.read.options(**options)
    whole = reader.csv(path)
    if str(options.get("header", "")).lower() != "true":
        return [whole]
    files = [unquote(file) for file in whole.inputFiles()]
    with ThreadPoolExecutor(READERS) as pool:
        headers = list(pool.map(lambda file: _first_line(spark, file), files))
    groups = defaultdict(list)
    for file, header in zip(files, headers):
        if header:
            groups[header].append(file)
    if len(groups) < 2:
        return [whole]
    if not set("*?[{") & set(path):
        # Columns that are kept in the names of folders are found below this one.
        reader = reader.option("basePath", path)
    return [reader.csv(group) for group in groups.values()]

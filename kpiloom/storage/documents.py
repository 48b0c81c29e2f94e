"""Publishing reports as UTF-8 text files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiloom.functions.text import fill_null_text
from kpiloom.storage.tables import SnapshotTable

MAX_SLUG_LENGTH = 40


def build_document_name(label_col: str) -> Column:
    """Build a file name from a label column that is safe on any file system.

    The digest prevents collisions between similar labels, such as 'North' and 'NORTH ', or null
    and 'None'.
    """
    slug = F.regexp_replace(F.lower(fill_null_text(label_col)), "[^a-z0-9]+", "-")
    digest = F.md5(F.to_json(F.array(label_col)))
    return F.concat_ws("-", F.substring(slug, 1, MAX_SLUG_LENGTH), digest)


def publish_documents(df: DataFrame, name: Column, text_col: str, path: str) -> None:
    """Write each row's text as ``document=<name>/part-*.txt``, replacing the previous snapshot.

    The executors write the files, so this scales to any number of documents.
    """
    documents_df = df.select(F.col(text_col).alias("value"), name.alias("document"))
    SnapshotTable(df.sparkSession, path).replace(
        documents_df, "document", file_format="text"
    )


def read_document_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``document`` currently published under ``path`` and its ``file`` location."""
    lines_df = SnapshotTable(spark, path).read()
    return lines_df.select("document", F.input_file_name().alias("file")).distinct()

"""Streaming ingestion of gzipped audit files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.plans.audit.documents import get_audit_collection
from shelfmark.plans.audit.load import publish_unseen
from shelfmark.plans.feeds.archive import archive_files, list_timestamped_files
from shelfmark.sources.files import HIDDEN_PREFIXES, LISTING_OPTIONS, describe_files
from shelfmark.streaming.runner import ANY_AGE, for_each_batch


def load_arriving_files(
    spark: SparkSession,
    inbox: str,
    archive: str,
    target: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append the documents from each timestamped file arriving in the inbox to the collection, then archive the file.

    The checkpoint tracks paths instead of a high-water mark, so late files are loaded too. The stream contains file
    names rather than lines, so each batch can parse every file with its own header. Events are grouped within a batch.

    Spark's file source skips names that start with ``_`` or ``.``, and names it has already seen. A heartbeat stream
    therefore forces a batch on every trigger, and each batch also picks up those files from the inbox. A file resent
    unchanged is only archived; a corrected file is published.
    """
    collection = get_audit_collection(spark, target)

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        inbox_files = {
            file.file_name: file.path
            for file in list_timestamped_files(spark, inbox)
            .dropna(subset="stamp")
            .collect()
        }
        eligible_names = {file.file_name for file in batch_df.collect()} | {
            file.name for file in collection.inputs(named=inbox_files)
        }
        files = {
            name: path
            for name, path in inbox_files.items()
            if name in eligible_names or name.startswith(HIDDEN_PREFIXES)
        }
        publish_unseen(collection, list(files.values()), label)
        archive_files(spark, inbox, archive, files)

    file_stream = describe_files(
        spark.readStream.load(inbox, **LISTING_OPTIONS, **ANY_AGE), inbox
    ).select("file_name")
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return for_each_batch(
        file_stream.union(heartbeat.selectExpr("string(NULL)")),
        publish_batch,
        checkpoint,
        every,
    )

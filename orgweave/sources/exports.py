"""Parse the registries' CSV exports into raw rows, with per-member statuses and record counts for auditing."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from orgweave import schemas
from orgweave.functions.delimited import split_fields, split_records, parse_typed_value
from orgweave.functions.identifiers import declared_siret
from orgweave.operators.joins import skew_join
from orgweave.sources.archives import BLOCK_BYTES, ExportFormat, unpack_archives
from orgweave.sources.scratch import stage

FORMATS = {
    "establishments": ExportFormat(
        ",", required_columns=tuple(schemas.ESTABLISHMENTS.names)
    ),
    "legal_units": ExportFormat(","),
    "associations": ExportFormat(";", every_member=True, latin1_fallback=True),
    "addresses": ExportFormat(
        ";", gzipped=True, required_columns=tuple(schemas.ADDRESSES.names)
    ),
}

# Tasks read whole Parquet row groups, so small row groups increase parallelism and bound memory use.
BLOCKS_PER_GROUP = 64

_MEMBER_KEY = ["file_name", "member"]


class Exports:
    """A set of archives, decompressed once to shared storage and then parsed in parallel."""

    def __init__(self, files_df: DataFrame, block_bytes: int = BLOCK_BYTES):
        unpacked_df = unpack_archives(files_df, FORMATS, block_bytes)
        # Partition by `shelf` so that each registry scans only its own blocks.
        partitioned_df = unpacked_df.withColumn(
            "shelf", F.nvl2("status", F.lit("verdicts"), "registry")
        )
        self._pieces = stage(
            partitioned_df,
            partitionBy="shelf",
            **{"parquet.block.size": BLOCKS_PER_GROUP * block_bytes},
        )
        # Stage the validation results separately so that Spark knows they are small and broadcasts them, instead of
        # shuffling each member's blocks back into a single task.
        validation_df = self._pieces.filter("shelf = 'verdicts'")
        self._members = stage(
            validation_df.select(
                *_MEMBER_KEY, "registry", "member_name", "status", "encoding", "header"
            )
        )

    def skipped_members(self) -> DataFrame:
        """Return the unreadable members and corrupt archives."""
        skipped_df = self._members.filter("status NOT IN ('read', 'ignored')")
        return skipped_df.select("registry", "file_name", "member_name", "status")

    def _records(self, registry: str) -> DataFrame:
        """Return each data record's `fields`, its `surplus` field count and the schema's column indexes (`places`)."""
        separator = FORMATS[registry].separator
        expected_columns = F.lit(schemas.REGISTRIES[registry].names)
        readable_df = self._members.filter(
            (F.col("registry") == registry) & (F.col("status") == "read")
        )
        headers_df = readable_df.select(
            *_MEMBER_KEY,
            F.when(F.col("encoding") == "latin-1", "ISO-8859-1")
            .otherwise("UTF-8")
            .alias("charset"),
            F.size("header").alias("width"),
            F.transform(
                expected_columns,
                lambda name: F.array_position("header", name).cast("int") - 1,
            ).alias("places"),
        )
        blocks_df = self._pieces.filter(F.col("shelf") == registry).select(
            *_MEMBER_KEY, "block"
        )
        records = split_records(F.expr("decode(block, charset)"), separator)
        fields = F.explode(
            F.transform(records, lambda record: split_fields(record, separator))
        )
        parsed_df = skew_join(blocks_df, headers_df, _MEMBER_KEY).select(
            *_MEMBER_KEY, "width", "places", fields.alias("fields")
        )
        return parsed_df.withColumn("surplus", F.size("fields") - F.col("width"))

    def rows(self, registry: str, observation: Observation | None = None) -> DataFrame:
        """Return the registry's raw rows with their `file_name`. `observation` collects read and dropped counts.

        Records with too many fields are dropped; records with too few are padded with nulls.
        """
        schema = schemas.REGISTRIES[registry]
        select_exprs = [
            f"get(fields, places[{index}]) AS {name}"
            for index, name in enumerate(schema.names)
        ]
        typed_columns = {
            field.name: parse_typed_value(field.name, field.dataType.typeName())
            for field in schema
        }
        if registry == "associations":
            typed_columns["siret"] = declared_siret(typed_columns["siret"])
        records_df = (
            self._records(registry)
            .selectExpr("file_name", "surplus", *select_exprs)
            .withColumns(typed_columns)
        )
        has_extra_fields = F.col("surplus") > 0
        missing_coordinates = ~has_extra_fields & _lacks_coordinates(registry)
        if observation is not None:
            records_df = records_df.observe(
                observation,
                F.count("*").alias("rows_read"),
                F.count_if(has_extra_fields).alias("rows_overlong"),
                F.count_if(missing_coordinates).alias("rows_no_coordinates"),
            )
        return records_df.filter(~has_extra_fields & ~missing_coordinates).select(
            "file_name", *schema.names
        )

    def audit(self) -> DataFrame:
        """Return each member's status and, if it was read, its total and malformed record counts."""
        records_df, *other_dfs = (
            self._records(registry).select(*_MEMBER_KEY, "surplus")
            for registry in FORMATS
        )
        for other_df in other_dfs:
            records_df = records_df.union(other_df)
        metrics = {
            "records": F.count("*"),
            "overlong_records": F.count_if(F.col("surplus") > 0),
            "short_records": F.count_if(F.col("surplus") < 0),
        }
        counts_df = records_df.groupBy(*_MEMBER_KEY).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )
        count_columns = [
            F.when(F.col("status") == "read", F.zeroifnull(name)).alias(name)
            for name in metrics
        ]
        audit_df = self._members.join(counts_df, _MEMBER_KEY, "left")
        return audit_df.select(
            "file_name", "member_name", "status", "encoding", *count_columns
        )


def _lacks_coordinates(registry: str) -> Column:
    return (
        F.isnull("lat") | F.isnull("lon") if registry == "addresses" else F.lit(False)
    )

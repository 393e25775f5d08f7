"""Test that hot keys are split across tasks. Sizes are scaled down and broadcasts disabled to mimic cluster plans."""

import itertools

import pytest
from pyspark.sql import functions as F

from orgweave import schemas
from orgweave.operators.joins import fan_out_joins, skew_join
from orgweave.operators.ranking import first_per_key
from orgweave.plans import (
    geography,
    linkage,
    load,
    profiles,
    quality,
    searching,
    serving,
)
from orgweave.registry import audits, cleaning, linking, unified
from tests.helpers import (
    configured,
    get_final_plan,
    get_initial_plans,
    collect_sorted_tuples,
)

NUM_ROWS = 120_000


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with configured(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(
        "id AS row", "if(id % 3 = 0, 0, id) AS key"
    )


def max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_with_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(skew_join(skewed, counts_df, "key", "left")) < 1 / 8


def test_fan_out_joins_split_skewed_right_side(spark, skewed):
    keys_df = spark.range(NUM_ROWS).toDF("key")
    assert max_partition_fraction(keys_df.join(skewed, "key", "left")) > 1 / 4
    assert (
        max_partition_fraction(
            fan_out_joins(keys_df, {"key": skewed}, rows_per_shard=1_000)
        )
        < 1 / 8
    )


def test_first_per_key_limits_rows_before_shuffle(skewed):
    plan = get_final_plan(first_per_key(skewed, ["key"], ["row"]).filter("key < 9"))
    assert "Partial" in plan.split("Exchange")[1]


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, written):
    right = spark.range(6_000).selectExpr("id % 2000 AS key", "id")
    assert (
        fan_out_joins(
            spark.range(2_000).toDF("key"), {"key": right}, rows_per_shard=2
        ).count()
        == 6_000
    )
    assert written[0].count() == 2_000


def test_large_fan_out_is_counted_and_deduplicated_without_materialisation(spark):
    def make_duplicate_rows(table, **values):
        columns = (
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in schemas.INPUTS[table]
        )
        return spark.range(10_000).select(*columns)

    siret = "11111111100011"
    registries = cleaning.Registries(
        cleaning.establishments(
            make_duplicate_rows("establishments", siret=siret, siren=siret[:9])
        ),
        cleaning.legal_units(make_duplicate_rows("legal_units", siren=siret[:9])),
        cleaning.associations(
            make_duplicate_rows("associations", id="W1", siret=siret)
        ),
        cleaning.addresses(make_duplicate_rows("addresses", lat=45, lon=4)),
    )
    assert collect_sorted_tuples(
        unified.unique_records(registries, ["siret", "id_rna", "latitude"])
    ) == [(siret, "W1", 45)]
    assert collect_sorted_tuples(
        audits.audit_fan_out(
            unified.build_weighted_sites(
                registries.with_sites(registries.sites.limit(100))
            )
        )
    ) == [(siret, 10**16, 100, 10**6, 10_000, 10_000)]
    assert collect_sorted_tuples(
        linking.classify_link_outcomes(registries.sites, registries.associations)
    ) == [("W1", "siret_link", 1)]


@pytest.mark.parametrize(
    "job",
    [
        searching.search_substring,
        searching.search_ranked,
        geography.nearest_establishments,
        linkage.link_fuzzy_names,
        serving.record_cards,
        quality.coverage_report,
    ],
    ids=lambda job: job.__name__,
)
def test_plans_use_only_equi_joins_without_forced_broadcasts(
    spark, tiny_dir, written, job
):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        plan = get_final_plan(job(spark, tiny_dir)) + get_initial_plans(*written)
    assert not [
        operator
        for operator in ("Cartesian", "NestedLoop", "Broadcast", "EvalPython")
        if operator in plan
    ]


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (load.unique_records, 8),
        (profiles.postal_shares, 11),
        (serving.record_cards, 15),
    ],
    ids=["records", "statistics", "cards"],
)
def test_core_plans_scan_sites_once_and_limit_shuffles(
    spark, tiny_dir, written, job, shuffles
):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_initial_plans(job(spark, tiny_dir), *written)
    assert (
        plan.count("establishments.parquet") == 1 and plan.count("Exchange") <= shuffles
    )


def test_unused_columns_and_tables_are_pruned(spark, tiny_dir):
    def get_file_scans(job):
        with configured(
            spark,
            {
                "spark.sql.maxMetadataStringLength": "10000",
                "spark.sql.shuffle.partitions": "2",
            },
        ):
            return " ".join(
                line
                for line in get_final_plan(job(spark, tiny_dir)).splitlines()
                if "FileScan" in line
            )

    assert "objet" not in get_file_scans(load.unique_records)
    assert "denomination" not in get_file_scans(profiles.postal_shares)
    assert "associations.parquet" not in get_file_scans(searching.search_autocomplete)

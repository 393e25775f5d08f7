"""End-to-end build pipeline, from landed archives to published and validated tables.

Phases share data only through tables in the output directory, so each can run independently and an interrupted
build can be resumed. Raw and clean tables completed from the same source are reused; everything else is rebuilt.
"""

from pyspark.sql import DataFrame, SparkSession

from orgweave.plans import extract, load, normalize, validate
from orgweave.registry import cleaning
from orgweave.registry.validation import Expectations
from orgweave.sources import landing
from orgweave.warehouse import Warehouse

PHASES = ("verify", "extract", "normalize", "load", "validate")


def run_phases(
    warehouse: Warehouse,
    landing_dir: str,
    phase: str | None = None,
    expected: Expectations = Expectations(),
) -> None:
    """Run all phases in order, or only `phase` if given."""
    if phase not in (None, *PHASES):
        raise ValueError(f"phase must be one of {PHASES}")
    spark = warehouse.spark
    phases = [phase] if phase else PHASES
    if "verify" in phases:
        extract.verify_landing_files(spark, landing_dir, warehouse.root)
    if "extract" in phases:
        files = landing.filter_usable_files(
            landing.read_archives(spark, landing_dir),
            warehouse.report("landing").read(),
        )
        extract.write_raw_tables(warehouse, files)
    if "normalize" in phases:
        normalize.write_clean_tables(
            warehouse, {name: warehouse.raw(name).read() for name in normalize.CLEANERS}
        )
    if "load" in phases:
        registries = cleaning.Registries(
            warehouse.clean("establishments").read(),
            cleaning.legal_units(warehouse.raw("legal_units").read()),
            warehouse.clean("associations").read(),
            warehouse.clean("addresses").read(),
        )
        load.publish_all(warehouse, registries)
    if "validate" in phases:
        validate.check_tables(warehouse, expected)


def build_registry_from_archives(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    expected: Expectations = Expectations(),
) -> DataFrame:
    """Run the full build on the usable archives and return the published unified table."""
    warehouse = Warehouse(spark, output_dir)
    run_phases(warehouse, landing_dir, expected=expected)
    return warehouse.unified.read()

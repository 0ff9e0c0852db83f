"""Warehouse initialization."""

from scorelake import schemas
from scorelake.jobs.environment import Environment

_DERIVED_TABLES = (
    schemas.ETL_METADATA,
    schemas.INTERACTION_FACT,
    schemas.SUMMARY_FACT,
    schemas.FUNNEL_FACT,
)

WAREHOUSE_TABLES = (*schemas.PLATFORM_TABLES, *_DERIVED_TABLES)


def set_up_warehouse(env: Environment) -> None:
    """Create any missing tables. Platform tables are copied from the source; derived tables start empty.

    All sources are validated against their schemas before anything is written.
    """
    sources = env.platform(verify=True)
    source_dfs = {spec.name: sources.read(spec) for spec in schemas.PLATFORM_TABLES}
    for spec in WAREHOUSE_TABLES:
        env.warehouse[spec].create_if_absent(source_dfs.get(spec.name))

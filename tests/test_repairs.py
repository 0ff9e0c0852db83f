"""Check that repair jobs modify only the affected data and are idempotent."""

import pytest

from scorelake.jobs import repairs
from scorelake.schemas import ETL_RUNS, INTERACTION_FACT, KEY_CORRECTIONS, SUMMARY_FACT
from tests.support import make_timestamp, create_dataframe


def get_current_table_folders(warehouse):
    return [
        warehouse[spec].folder.current()
        for spec in (INTERACTION_FACT, SUMMARY_FACT, ETL_RUNS)
    ]


def test_regrade_rejects_conflicting_corrections(spark, platform):
    with pytest.raises(ValueError, match="several"):
        repairs.regrade(
            platform.env, create_dataframe(spark, KEY_CORRECTIONS, [(1, "C"), (1, "D")])
        )

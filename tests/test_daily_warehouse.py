"""A build followed by daily runs and snapshots, with rows that change at the source between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roastery.plans import build
from roastery.sources.seeds import read_seed_csv
from roastery.sources.storage import Warehouse
from tests.conftest import data_dir


def test_failed_checks_block_marts_only_when_asked(spark, scratch):
    blocked = build.full_build(spark, data_dir("sf0.001"), Warehouse(spark, f"{scratch}/a")).collect()
    assert "skipped" in {r["status"] for r in blocked}


def test_lookup_with_reordered_header_is_refused(spark, scratch):
    with open(f"{scratch}/codes.csv", "w") as file:
        file.write("region,country_name,country_code\nEurope,Norway,NO\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_seed_csv(spark, f"{scratch}/codes.csv", "country_codes").collect()

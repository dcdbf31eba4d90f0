"""The streaming jobs, backfilled from archived feeds and pages with one stop and restart midway.

Each takes a session and the folder that holds the input tables, and returns the finished table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.ingest import RECORDS_PER_FILE, union_shop_tables
from tillworks.sources.inputs import read_input
from tillworks.streaming import loading, views
from tillworks.streaming.batches import backfill

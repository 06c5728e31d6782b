"""The six analytic views.

Each view is defined once, in a Spark SQL file of the same name, with placeholders for the gold
tables. The same query runs against any `Star` and is published to the catalog for SQL users.
"""

from __future__ import annotations

from functools import partial
from importlib.resources import files

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import combine_summaries, summarize, union_labeled
from tellerlake.schema.star import GOLD_TABLES, Star
from tellerlake.session import run_concurrently
from tellerlake.sources.warehouse import Warehouse

"""Date ranges, inputs and temporary outputs shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simrec.functions import tagged_text
from simrec.functions.days import DayRange, rolling_range
from simrec.operators.behavior import device_actions
from simrec.operators.catalog import with_min_app_name
from simrec.operators.corpus import text_tokens
from simrec.operators.link_weights import EdgeWeightMix
from simrec.operators.vocabulary import count_items
from simrec.operators.word_graph import build_noun_documents
from simrec.runtime import unique_name, new_scratch_path
from simrec.sinks.day_table import Output
from simrec.sources.warehouse import Warehouse

RUN_DAY = 20170602
ROLLING_DAYS = rolling_range(RUN_DAY)
DAY = ROLLING_DAYS.last
ALL_HISTORY = DayRange(None, DAY)
OFFLINE_STORE_DAYS = DayRange(20170518, DAY)

# Date of the catalog snapshot used when the descriptions were POS-tagged.
TAGGING_DAY = 20170525

FULL_MIX = EdgeWeightMix(uniform=4, position=3, idf=2, similarity=1)


def read_all_installs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all installs from the device log as (user_id, item, event_time, stat_date)."""
    return device_actions(Warehouse(spark, data_dir).table("device_log"))


def new_output(spark: SparkSession, name: str) -> Output:
    """Return an output target with a unique table name and path, using ``name`` as its view."""
    return Output(unique_name(name), new_scratch_path(spark, name), view=name)


def build_titled_documents(warehouse: Warehouse) -> DataFrame:
    """Build a document from each description's nouns, using the app name as its title."""
    catalog = warehouse.snapshot("app_catalog", TAGGING_DAY)
    named_descriptions = with_min_app_name(warehouse.descriptions(), catalog)
    return build_noun_documents(named_descriptions, title="app_name")


def count_words(warehouse: Warehouse) -> DataFrame:
    """Return word counts across all descriptions as (item, cnt), regardless of POS tag."""
    words = tagged_text.words(F.col("pos_text"))
    return count_items(text_tokens(warehouse.descriptions(), "doc_id", words))

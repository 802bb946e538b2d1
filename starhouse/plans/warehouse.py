"""Unified access to the bronze, silver and gold layers, whether stored or derived on demand."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial
from math import prod
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
)

from starhouse.functions.dates import null_future_dates
from starhouse.functions.text import normalize_text
from starhouse.operators.joins import Lookup, join_lookups
from starhouse.plans import star
from starhouse.plans.silver import cleanse
from starhouse.session import run_concurrently, now
from starhouse.sources.catalog import register_tables
from starhouse.sources.files import Folder
from starhouse.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOAD_TIMESTAMP_COLUMN,
    LOCATIONS,
    PRODUCTS,
    SALES,
    read_extract,
)
from starhouse.sources.scratch import materialize, new_scratch_path
from starhouse.sources.store import PartitionLayout, TableStore

# In addition to the medallion layers, ``marts`` holds exports and summaries, and ``audit`` holds check results.
LAYERS = BRONZE, SILVER, GOLD, MARTS, AUDIT = (
    "bronze",
    "silver",
    "gold",
    "marts",
    "audit",
)
DIMENSIONS = DIM_CUSTOMERS, DIM_PRODUCTS = "dim_customers", "dim_products"
FACT_SALES = "fact_sales"
REPORT_CUSTOMERS = "report_customers"
REPORT_PRODUCTS = "report_products"
SURROGATE_KEYS = {DIM_CUSTOMERS: "customer_key", DIM_PRODUCTS: "product_key"}
_LOOKUPS = {
    DIM_PRODUCTS: star.build_product_lookup,
    DIM_CUSTOMERS: star.build_customer_lookup,
}


class Warehouse:
    """Provides access to the tables under ``root``, deriving missing or stale ones from the upstream layer.

    Raw tables missing from bronze are read from the ``extract`` folder, which defaults to the one used
    by the last silver load and falls back to ``root``. ``as_of`` is the reference time for load
    timestamps, ages, recency and future-date checks. It defaults to the current time, captured once in
    the session time zone.

    Each SQL namespace is the layer name, prefixed with the session's
    ``spark.starhouse.namespacePrefix`` if set, so that multiple warehouses can share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        extract: str | None = None,
        as_of: datetime | None = None,
    ):
        self.spark = spark
        self.root = root
        self.stores = {layer: TableStore(spark, f"{root}/{layer}") for layer in LAYERS}
        self.extract = (
            Folder(spark, extract).path
            if extract
            else self.stores[SILVER].notes.get("extract")
        )
        self.as_of = as_of or now(spark)
        self._derived: dict[str, DataFrame] = {}
        self._building = {DIM_CUSTOMERS: Lock(), DIM_PRODUCTS: Lock()}

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, as_of: datetime | None = None
    ) -> "Warehouse":
        """Open a loaded warehouse, or an extract of raw Parquet tables.

        Extracts are read-only, so job output is written to scratch space instead.
        """
        folder = Folder(spark, location)
        if folder.exists(BRONZE) or folder.exists(SILVER):
            return cls(spark, location, as_of=as_of)
        return cls(spark, new_scratch_path(spark, "warehouse"), location, as_of)

    @property
    def loaded_at(self) -> datetime | None:
        """The run time of the last silver load, or None if silver has never been loaded."""
        run_time = self.stores[SILVER].notes.get("run_time")
        return datetime.fromisoformat(run_time) if run_time else None

    @property
    def gold_is_current(self) -> bool:
        """Whether the stored star schema was built from the latest silver commit and is valid for ``as_of``."""
        return (
            self.stores[GOLD].notes.get("silver_commit") == self.stores[SILVER].number
            and not self.looks_back
        )

    @property
    def reports_are_current(self) -> bool:
        """Whether the stored reports are up to date. Ages and recency are valid only for the month of publication."""
        return self.gold_is_current and self.stores[GOLD].notes["run_time"].startswith(
            f"{self.as_of:%Y-%m}"
        )

    @property
    def looks_back(self) -> bool:
        """Whether ``as_of`` precedes the last load date, in which case stored birthdates may be later than ``as_of``."""
        return self.loaded_at is not None and self.as_of.date() < self.loaded_at.date()

    def bronze(self, table: str) -> DataFrame:
        """Read a raw table from the bronze layer, falling back to the extract."""
        store = self.stores[BRONZE]
        return (
            store.read(table)
            if table in store
            else read_extract(self.spark, self.extract or self.root, table)
        )

    def silver(self, table: str) -> DataFrame:
        """Return a cleansed table without its load timestamp. Birthdates nulled at load time remain null."""
        store = self.stores[SILVER]
        if table in store:
            df = store.read(table).drop(LOAD_TIMESTAMP_COLUMN)
            may_have_future_dates = table == DEMOGRAPHICS and self.looks_back
            return (
                df.withColumn("bdate", null_future_dates("bdate", self.as_of))
                if may_have_future_dates
                else df
            )
        if table in self._derived:
            return self._derived[table]
        return cleanse(table, self.bronze(table), self.as_of)

    def cleanse_once(self, *tables: str) -> None:
        """Materialize any of the given silver tables that are not stored, to avoid recomputing them on each read."""
        missing = [
            table
            for table in tables
            if table not in self.stores[SILVER] and table not in self._derived
        ]
        materialized = run_concurrently(
            self.spark, *(partial(materialize, self.silver(table)) for table in missing)
        )
        self._derived.update(zip(missing, materialized, strict=True))

    def dimension(self, name: str) -> DataFrame:
        """Return ``dim_customers`` or ``dim_products``. A derived dimension is built once per instance."""
        if self.gold_is_current:
            return self.stores[GOLD].read(name)
        with self._building[name]:
            if name not in self._derived:
                self._derived[name] = self.build_dimension(name)
        return self._derived[name]

    def dimensions(self) -> list[DataFrame]:
        """Return the customer and product dimensions, building them concurrently if needed."""
        return run_concurrently(
            self.spark, *(partial(self.dimension, name) for name in DIMENSIONS)
        )

    def build_dimension(self, name: str) -> DataFrame:
        """Rebuild a dimension from the silver layer."""
        build_fn = (
            star.build_customer_dimension
            if name == DIM_CUSTOMERS
            else star.build_product_dimension
        )
        return build_fn(self._unkeyed(name))

    def dimension_rows(self, name: str) -> DataFrame:
        """Return a dimension for queries that do not need its surrogate key, avoiding a sort if it is derived."""
        return self.dimension(name) if self.gold_is_current else self._unkeyed(name)

    def match_counts(self, name: str) -> DataFrame:
        """Count dimension rows per ``customer_id`` or normalized ``product_number``, in a ``matches`` column."""
        key = (
            col("customer_id")
            if name == DIM_CUSTOMERS
            else normalize_text("product_number").alias("product_number")
        )
        return self.dimension_rows(name).groupBy(key).agg(count("*").alias("matches"))

    def fact(
        self,
        customer_columns: Sequence[str] = (),
        product_columns: Sequence[str] = (),
        true_keys: Collection[str] = DIMENSIONS,
    ) -> DataFrame:
        """Return the sales fact with the given customer and product attributes appended.

        Omit a dimension from ``true_keys`` if its keys are only used for counting or grouping. A derived
        fact then uses unique but arbitrary keys, which avoids sorting and materializing the full dimension.
        """
        if self.gold_is_current:
            return self._stored_fact(
                {DIM_CUSTOMERS: customer_columns, DIM_PRODUCTS: product_columns}
            )
        inputs = run_concurrently(
            self.spark,
            partial(self.silver, SALES),
            partial(
                self._keyed, DIM_CUSTOMERS, customer_columns, DIM_CUSTOMERS in true_keys
            ),
            partial(
                self._keyed, DIM_PRODUCTS, product_columns, DIM_PRODUCTS in true_keys
            ),
        )
        return star.build_sales_fact(*inputs, customer_columns, product_columns)

    def fact_totals(
        self, periods: Mapping[str, Column], dated: bool = True
    ) -> DataFrame:
        """Sum the fact's ``sales_amount`` and ``quantity``, grouped by expressions over ``order_date``.

        This never builds a derived fact. Instead, each order line is weighted by the fan-out the dimension
        joins would produce, so only the few keys with multiple dimension rows need a lookup.
        """
        order_lines = (
            self.fact() if self.gold_is_current else self._weighted_sales(DIMENSIONS)
        )
        return _aggregate_order_lines(order_lines, periods, dated)

    def fact_totals_by(
        self,
        dimension: str,
        periods: Mapping[str, Column],
        columns: Sequence[str] = (),
        dated: bool = True,
    ) -> DataFrame:
        """Compute ``fact_totals`` per dimension row, adding its ``columns`` and an ``is_matched`` flag.

        Order lines are aggregated before the dimension join to avoid skew. Unmatched lines may produce
        multiple rows per period. ``first_day`` and ``last_day`` are the earliest and latest order dates.
        """
        if self.gold_is_current:
            order_lines = self.fact()
            join_key = col(SURROGATE_KEYS[dimension])
        else:
            order_lines = self._weighted_sales(
                [name for name in DIMENSIONS if name != dimension]
            )
            join_key = (
                col("customer_id")
                if dimension == DIM_CUSTOMERS
                else normalize_text("product_number")
            )
        totals = _aggregate_order_lines(
            order_lines, {**periods, "_key": join_key}, dated
        )
        if self.gold_is_current and not columns:
            return totals.withColumn("is_matched", isnotnull("_key")).drop("_key")
        dimension_df = self.dimension_rows(dimension).select(
            join_key.alias("_key"), lit(True).alias("is_matched"), *columns
        )
        return (
            totals.join(dimension_df, "_key", "left")
            .fillna({"is_matched": False})
            .drop("_key")
        )

    def save(
        self,
        layer: str,
        table: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
    ) -> DataFrame:
        """Create or overwrite a table, register it in the catalog, and read it back."""
        self.stores[layer].full_refresh(table, df, layout)
        self.register(layer, [table])
        return self.stores[layer].read(table)

    def namespace(self, layer: str) -> str:
        return self.spark.conf.get("spark.starhouse.namespacePrefix", "") + layer

    def register(self, layer: str, tables: Iterable[str] | None = None) -> None:
        """Make a layer's committed tables queryable by name, as in ``gold.fact_sales``."""
        register_tables(self.stores[layer], self.namespace(layer), tables)

    def _unkeyed(self, dimension: str) -> DataFrame:
        if dimension == DIM_CUSTOMERS:
            return star.enrich_customers(
                self.silver(CUSTOMERS),
                self.silver(DEMOGRAPHICS),
                self.silver(LOCATIONS),
            )
        return star.enrich_products(self.silver(PRODUCTS), self.silver(CATEGORIES))

    def _keyed(
        self, dimension: str, columns: Sequence[str], use_true_keys: bool
    ) -> DataFrame:
        if use_true_keys:
            return self.dimension(dimension)
        natural_key = "customer_id" if dimension == DIM_CUSTOMERS else "product_number"
        arbitrary_key = monotonically_increasing_id().alias(SURROGATE_KEYS[dimension])
        return materialize(
            self._unkeyed(dimension).select(*{natural_key, *columns}, arbitrary_key)
        )

    def _stored_fact(
        self, columns_by_dimension: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        lookup_specs = (
            (name, SURROGATE_KEYS[name], columns)
            for name, columns in columns_by_dimension.items()
            if columns
        )
        lookups = [
            Lookup(self.dimension(name).select(key, *columns), key)
            for name, key, columns in lookup_specs
        ]
        return join_lookups(self.stores[GOLD].read(FACT_SALES), lookups)

    def _weighted_sales(self, dimensions: Sequence[str]) -> DataFrame:
        """Return order lines with natural keys, scaling their measures by the join fan-out of ``dimensions``."""

        def build_fanout_lookup(name: str) -> Lookup:
            return _LOOKUPS[name](
                self.match_counts(name)
                .filter("matches > 1")
                .withColumnRenamed("matches", name),
                name,
            )

        inputs = run_concurrently(
            self.spark,
            partial(self.silver, SALES),
            *(partial(build_fanout_lookup, name) for name in dimensions),
        )
        fanout = prod(coalesce(name, lit(1)) for name in dimensions)
        return (
            star.join_sales_to_dimensions(*inputs)
            .withColumns(
                {
                    measure: col(measure) * fanout
                    for measure in ("sales_amount", "quantity")
                }
            )
            .withColumnsRenamed(
                {"sls_cust_id": "customer_id", "sls_prd_key": "product_number"}
            )
        )


def _aggregate_order_lines(
    order_lines: DataFrame, group_exprs: Mapping[str, Column], dated: bool
) -> DataFrame:
    order_lines = (
        order_lines.filter(col("order_date").isNotNull()) if dated else order_lines
    )
    return order_lines.groupBy(
        *(expr.alias(name) for name, expr in group_exprs.items())
    ).agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("quantity").alias("quantity"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )

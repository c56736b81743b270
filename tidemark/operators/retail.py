"""Retail purchase operators: masking, patterns, rewards, routing, alerts and pairing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scalar import amount, customer_name, mask_card, ntz_micros, points
from tidemark.operators.prefix import Running, running_aggregates

PURCHASE_COLUMNS = ["seq", "customer_id", "first_name", "last_name", "card_number", "item", "department",
                    "employee_id", "quantity", "price", "ts", "zip_code", "store_id"]

# Department branches of the retail job, in match order.
DEFAULT_BRANCHES = ("cafe", "electronics")
# Employee whose purchases raise a security alert.
WATCHED_EMPLOYEE = "0000"
# Purchases above this amount go to the large-purchase output.
LARGE_PURCHASE_MINIMUM = 100.00


def masked(purchases: DataFrame) -> DataFrame:
    """Every purchase column unchanged except the card number, which is masked."""
    return purchases.withColumn("card_number", mask_card("card_number")).select(*PURCHASE_COLUMNS)


def is_large(minimum: float = LARGE_PURCHASE_MINIMUM) -> Column:
    return amount() > F.lit(float(minimum))


def is_watched(employee: str = WATCHED_EMPLOYEE) -> Column:
    return F.lower(F.col("employee_id")) == F.lower(F.lit(employee))


def purchase_patterns(purchases: DataFrame) -> DataFrame:
    """Zip code, item, time and amount of each purchase."""
    return purchases.select("seq", "zip_code", "item", F.col("ts").alias("purchase_ts"),
                            amount().alias("amount"))


def purchase_rewards(purchases: DataFrame) -> DataFrame:
    """Points earned by each purchase on its own: one per whole currency unit."""
    total = amount()
    return purchases.select("seq", "customer_id", customer_name("last_name", "first_name").alias("customer_name"),
                            total.alias("purchase_total"), points(total).alias("points"))


def large_purchases(purchases: DataFrame, minimum: float = LARGE_PURCHASE_MINIMUM) -> DataFrame:
    """Purchases whose amount is strictly above ``minimum``, with the card masked."""
    return (purchases.where(is_large(minimum)).withColumn("amount", amount())
            .select("seq", "customer_id", "item", "department", "quantity", "price", "amount", "ts",
                    mask_card("card_number").alias("card_number")))


def security_alerts(purchases: DataFrame, employee: str = WATCHED_EMPLOYEE) -> DataFrame:
    """Purchases handled by ``employee``: whole-string match ignoring case, no trimming."""
    return (purchases.where(is_watched(employee))
            .select("seq", "employee_id", F.col("ts").alias("purchase_ts"), "item", "store_id", "customer_id"))


def route_column(department: str, branches: Sequence[str]):
    """The first branch whose name equals the department ignoring case; null when none does."""
    route = F.lit(None).cast("string")
    for branch in reversed(list(branches)):
        route = F.when(F.lower(F.col(department)) == F.lower(F.lit(branch)), F.lit(branch)).otherwise(route)
    return route


def department_routing(purchases: DataFrame, branches: Sequence[str] = DEFAULT_BRANCHES) -> DataFrame:
    """Route each purchase to its department branch; first match wins, others are dropped."""
    return (purchases.withColumn("route", route_column("department", branches))
            .where(F.col("route").isNotNull())
            .select("seq", "route", "department", "customer_id", "item", "quantity", "price"))


#: Columns of each output of the retail job, by the column of :func:`tagged_outputs` that holds them.
OUTPUTS = {
    "archive": {c: c for c in PURCHASE_COLUMNS},
    "patterns": {"seq": "seq", "zip_code": "zip_code", "item": "item", "ts": "purchase_ts", "amount": "amount"},
    "rewards": {"seq": "seq", "customer_id": "customer_id", "customer_name": "customer_name",
                "amount": "purchase_total", "points": "points"},
    "large_purchases": {c: c for c in ("seq", "customer_id", "item", "department", "quantity", "price", "amount", "ts",
                                       "card_number")},
    "security_alerts": {"seq": "seq", "employee_id": "employee_id", "ts": "purchase_ts", "item": "item",
                        "store_id": "store_id", "customer_id": "customer_id"},
    "departments": {c: c for c in ("seq", "route", "department", "customer_id", "item", "quantity", "price")},
}


def tagged_outputs(source: DataFrame, branches: Sequence[str] = DEFAULT_BRANCHES, employee: str = WATCHED_EMPLOYEE,
                   minimum: float = LARGE_PURCHASE_MINIMUM) -> DataFrame:
    """A row for each output (``output``) that a masked purchase belongs to, with that output's columns
    filled and all others null, so that one pass and one write serve all outputs."""
    due = {"archive": F.lit(True), "patterns": F.lit(True), "rewards": F.lit(True), "large_purchases": is_large(minimum),
           "security_alerts": is_watched(employee), "departments": F.col("route").isNotNull()}
    rows = source.withColumn("route", route_column("department", branches)).select(
        "*", customer_name("last_name", "first_name").alias("customer_name"), amount().alias("amount"),
        points(amount()).alias("points"),
        F.explode(F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in due.items()]))).alias("output"))
    return rows.select("output", *[
        F.when(F.col("output").isin([name for name, columns in OUTPUTS.items() if c in columns]), F.col(c)).alias(c)
        for c in rows.columns if c != "output"])


def running_rewards(purchases: DataFrame, rows_per_block: int | None = None, bounds=None) -> DataFrame:
    """Each purchase's points, the customer's running point total in seq order, and the
    calendar days since the customer's previous purchase.

    The running total and the previous purchase come from blocked prefix scans,
    so a customer with a huge history is spread over many tasks.
    """
    kept = (purchases.where(F.col("customer_id").isNotNull())
            .withColumn("purchase_total", amount())
            .withColumn("points", points("purchase_total"))
            .withColumn("customer_name", customer_name("last_name", "first_name")))
    kwargs = {"rows_per_block": rows_per_block} if rows_per_block else {}
    scanned = running_aggregates(kept, ["customer_id"], ["seq"], [
        Running("points", "sum", "total_points"),
        Running(F.struct(F.col("ts").alias("ts")), "last", "_previous", include_current=False),
    ], bounds=bounds, **kwargs)
    prev_ts = F.col("_previous.ts")
    days = F.when(prev_ts.isNotNull() & F.col("ts").isNotNull(),
                  F.datediff(F.to_date("ts"), F.to_date(prev_ts))).otherwise(F.lit(0))
    return scanned.select("seq", "customer_id", "customer_name", "purchase_total", "points", "total_points",
                          days.cast("int").alias("days_from_last_purchase"))


def pairable(purchases: DataFrame, department: str) -> DataFrame:
    """One department's purchases as a side of a pair, with their time ``_us`` and what they count for."""
    counts = (F.col("price") > 0) & (F.col("quantity") > 0)
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()
                            & (F.lower(F.col("department")) == F.lit(department.lower())))
            .withColumn("_us", ntz_micros("ts")).withColumn("_amount", F.when(counts, amount()).otherwise(F.lit(0.0))))


def pair_columns() -> list[Column]:
    """The columns of a pair of purchases ``b`` and ``k``."""
    return [F.col("b.seq").alias("beer_seq"), F.col("k.seq").alias("book_seq"),
            F.col("b.customer_id").alias("customer_id"),
            customer_name(F.col("b.last_name"), F.col("b.first_name")).alias("customer_name"),
            F.col("b.ts").alias("purchase_ts1"), F.col("k.ts").alias("purchase_ts2"),
            F.array_compact(F.array(F.col("b.item"), F.col("k.item"))).alias("items"),
            (F.col("b._amount") + F.col("k._amount")).alias("total_amount")]


def correlated_purchases(purchases: DataFrame, window_minutes: float = 20.0,
                         left_department: str = "beer", right_department: str = "book") -> DataFrame:
    """Pair each customer's ``left_department`` purchase with their ``right_department``
    purchases at most ``window_minutes`` apart, both bounds inclusive.

    The join key is (customer, time bucket of the window's width), with the right
    side copied into the neighbouring buckets, so a customer with a long history
    is split by time instead of landing in one task, and no pair outside the
    window is ever formed.
    """
    width = int(window_minutes * 60 * 1_000_000)
    bucket = F.floor(F.col("_us") / F.lit(width)).cast("long")
    left = pairable(purchases, left_department).withColumn("_bucket", bucket).alias("b")
    right = (pairable(purchases, right_department)
             .withColumn("_bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))).alias("k"))
    pairs = left.join(right, (F.col("b.customer_id") == F.col("k.customer_id"))
                      & (F.col("b._bucket") == F.col("k._bucket"))
                      & (F.abs(F.col("b._us") - F.col("k._us")) <= F.lit(width)))
    return pairs.select(*pair_columns())


def department_affinity(purchases: DataFrame, window_minutes: float = 20.0) -> DataFrame:
    """For each two departments, the purchases of one customer in both at most ``window_minutes``
    apart, bound included: ``purchase_pairs`` counts every combination, ``customers`` who made one.

    Pairs are counted, not formed. Time is cut into spans as long as the window: two purchases
    in one span always match, so their numbers are multiplied. For a purchase in the next span,
    moved back by the window, a running count finds the earlier ones it still reaches.
    """
    width = int(window_minutes * 60 * 1_000_000)
    us = ntz_micros("ts")
    bought = (purchases.where("customer_id is not null and department is not null and ts is not null")
              .select("customer_id", F.lower("department").alias("a"), us.alias("us"),
                      (us - F.pmod(us, F.lit(width))).alias("span"))
              .groupBy("customer_id", "span", "a", "us").agg(F.count(F.lit(1)).alias("n")))
    totals = bought.groupBy("customer_id", "span", "a").agg(F.sum("n").alias("n"))
    within = (totals.join(totals.select("customer_id", "span", F.col("a").alias("b"), F.col("n").alias("m")),
                          ["customer_id", "span"]).where("a < b")
              .select("customer_id", "a", "b", (F.col("n") * F.col("m")).alias("pairs")))

    later = bought.select("customer_id", (F.col("span") - width).alias("span"), F.col("a").alias("b"),
                          (F.col("us") - width).alias("us"), F.col("n").alias("m"))
    present = totals.select("customer_id", (F.col("span") - width).alias("span"), F.col("a").alias("b"))
    asked = bought.join(present, ["customer_id", "span"]).where("a != b")
    so_far = Window.partitionBy("customer_id", "span", "b").orderBy("us").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    across = (asked.unionByName(later, allowMissingColumns=True).withColumn("reached", F.sum("m").over(so_far))
              .where("a is not null and reached > 0")
              .select("customer_id", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                      (F.col("n") * F.col("reached")).alias("pairs")))
    return (within.unionByName(across).groupBy("customer_id", "a", "b").agg(F.sum("pairs").alias("pairs"))
            .groupBy(F.col("a").alias("department_a"), F.col("b").alias("department_b"))
            .agg(F.sum("pairs").alias("purchase_pairs"), F.count(F.lit(1)).alias("customers")))


def audit_outputs(archive: DataFrame, outputs: dict[str, DataFrame]) -> DataFrame:
    """Per purchase date and output, the rows that belong there by the output's rule against those it holds.

    Rows are matched by ``seq``. Output rows whose seq the archive lacks count as extra rows of the null date.
    """
    route = route_column("department", DEFAULT_BRANCHES)
    rules = {"patterns": F.lit(True), "rewards": F.lit(True), "large_purchases": is_large(),
             "security_alerts": is_watched(), **{b: route.eqNullSafe(F.lit(b)) for b in DEFAULT_BRANCHES}}
    names = list(outputs)
    rows = archive.select("seq", F.to_date("ts").alias("batch_date"), F.lit(1).alias("archived"), *[
        F.coalesce(rules[n], F.lit(False)).cast("int").alias(f"due_{n}") for n in names])
    for name, df in outputs.items():
        rows = rows.unionByName(df.select("seq", F.lit(1).alias(f"has_{name}")), allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
              ["archived", *[f"{kind}_{n}" for n in names for kind in ("due", "has")]]]
    by_seq = rows.groupBy("seq").agg(F.max("batch_date").alias("batch_date"), *counts)
    each = by_seq.select("batch_date", "archived", F.explode(F.array(*[
        F.struct(F.lit(n).alias("output"), F.col(f"due_{n}").alias("due"), F.col(f"has_{n}").alias("has"))
        for n in names])).alias("o")).select("batch_date", "archived", "o.*")
    zero = F.lit(0).cast("long")
    return (each.groupBy("batch_date", "output")
            .agg(F.sum("archived").alias("archive_rows"), F.sum("due").alias("expected_rows"),
                 F.sum("has").alias("output_rows"),
                 F.sum(F.greatest(F.col("due") - F.col("has"), zero)).alias("missing_rows"),
                 F.sum(F.greatest(F.col("has") - F.col("due"), zero)).alias("extra_rows"))
            .withColumn("reconciled", (F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)))

"""Checkout: turn a table of order requests into orders, serially consistent.

A request is ``(request_id, customer_id, address_id, product_ids, quantities,
promo_code, requested_at)`` with 1-based parallel arrays. Requests are processed as if
one at a time in ``request_id`` order: each is accepted whole or rejected with the
first failing check, and a rejected request consumes no stock and no promo use.

Checks, in order: ``length_mismatch``, ``invalid_promo``, ``unknown_customer``,
``unknown_address``, ``empty_order``, then per position ``product_unavailable``,
``insufficient_stock``, ``invalid_quantity``.

Allocation cannot be one running sum (a rejection frees what it asked for), so it goes in
rounds over the undecided requests for contended resources (a product, or a capped promo)
and what is left of these. A request that fits even if all undecided ones before it are
accepted is accepted; one that asks for more than is left of any resource is rejected. Whatever
is settled leaves the rounds for good: taking a later accepted request off what is left never
changes the verdict on an earlier one, since the later one was accepted with room for it. Once
the undecided demand is small, one task settles the rest request by request.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from emporia.functions.dates import utc_date
from emporia.functions.money import MONEY, apply_discount, line_revenue
from emporia.functions.ordering import running_sums_before, with_positions
from emporia.functions.skew import lookup
from emporia.operators.maintenance import apply_defaults

# Rejection reasons, in the order the checks run.
CHECK_ORDER = ["length_mismatch", "invalid_promo", "unknown_customer", "unknown_address",
               "empty_order", "product_unavailable", "insufficient_stock", "invalid_quantity"]

ACCEPTED = "accepted"


def _arrays_ok() -> F.Column:
    """Both arrays present, non-empty and of equal size."""
    p, q = F.col("product_ids"), F.col("quantities")
    return (p.isNotNull() & q.isNotNull() & (F.size(p) > 0) & (F.size(q) > 0)
            & (F.size(p) == F.size(q)))


def request_lines(requests: DataFrame) -> DataFrame:
    """One row per position of requests with usable arrays: request_id, line_no, product_id, quantity."""
    zipped = F.arrays_zip(F.col("product_ids").alias("product_id"), F.col("quantities").alias("quantity"))
    return (requests.filter(_arrays_ok())
            .select("request_id", F.posexplode(zipped).alias("_pos", "_line"))
            .select("request_id", (F.col("_pos") + 1).cast("int").alias("line_no"),
                    F.col("_line.product_id").alias("product_id"),
                    F.col("_line.quantity").alias("quantity")))


def price_order_lines(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Priced lines at the current price of active products; null price otherwise."""
    active = products.filter(F.col("is_active")).select("product_id", F.col("price").alias("unit_price"))
    return (request_lines(requests).join(active, "product_id", "left")
            .select("request_id", "line_no", "product_id", "quantity", "unit_price"))


def resolve_promos(requests: DataFrame, promos: DataFrame) -> DataFrame:
    """Each request's promo code matched exactly, and whether it is valid as stored."""
    p = F.broadcast(promos.select("promo_id", F.col("code").alias("promo_code"), "discount_pct",
                                  "valid_from", "valid_until", "max_uses", "times_used"))
    day = utc_date("requested_at")
    valid = (F.col("promo_id").isNotNull() & day.between(F.col("valid_from"), F.col("valid_until"))
             & (F.col("max_uses").isNull() | (F.col("times_used") < F.col("max_uses"))))
    return (requests.filter(F.col("promo_code").isNotNull())
            .join(p, "promo_code", "left")
            .select("request_id", "promo_id", "discount_pct",
                    F.coalesce(valid, F.lit(False)).alias("is_valid")))


def _line_checks(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per request, the first position failing a stateless check and that check."""
    active = products.filter(F.col("is_active")).select("product_id", F.lit(True).alias("_active"))
    lines = request_lines(requests).join(active, "product_id", "left")
    code = (F.when(F.col("_active").isNull(), F.lit(0))
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(2)))
    return (lines.filter(code.isNotNull())
            .groupBy("request_id").agg(F.min(F.struct(F.col("line_no"), code.alias("code"))).alias("_first"))
            .select("request_id", F.when(F.col("_first.code") == 0, F.lit("product_unavailable"))
                    .otherwise(F.lit("invalid_quantity")).alias("_line_reason")))


def _request_flags(requests: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """The requests with the checks that concern neither their promo nor single lines."""
    cust = customers.select("customer_id").distinct().withColumn("_cust", F.lit(True))
    addr = addresses.select("address_id").distinct().withColumn("_addr", F.lit(True))
    p, q = F.col("product_ids"), F.col("quantities")
    some = p.isNotNull() & q.isNotNull() & (F.size(p) > 0) & (F.size(q) > 0)
    return (lookup(lookup(requests, cust, "customer_id"), addr, "address_id")
            .select(*requests.columns,
                    (some & (F.size(p) != F.size(q))).alias("length_mismatch"),
                    F.col("_cust").isNull().alias("unknown_customer"),
                    (F.col("address_id").isNotNull() & F.col("_addr").isNull()).alias("unknown_address"),
                    (~some).alias("empty_order")))


def validate_order_requests(requests: DataFrame, customers: DataFrame, addresses: DataFrame,
                            products: DataFrame) -> DataFrame:
    """Requests failing a check that needs no stock or promo state, with the first reason."""
    flags = _request_flags(requests, customers, addresses).join(
        _line_checks(requests, products), "request_id", "left")
    reason = (F.when(F.col("length_mismatch"), F.lit("length_mismatch"))
              .when(F.col("unknown_customer"), F.lit("unknown_customer"))
              .when(F.col("unknown_address"), F.lit("unknown_address"))
              .when(F.col("empty_order"), F.lit("empty_order"))
              .otherwise(F.col("_line_reason")))
    return (flags.select("request_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()).orderBy("request_id"))


@dataclass
class CheckoutInputs:
    requests: DataFrame
    customers: DataFrame
    addresses: DataFrame
    products: DataFrame
    promos: DataFrame


def check_requests(inp: CheckoutInputs) -> DataFrame:
    """All requests with their dense position ``_seq`` in request order, their promo and every check without state.

    ``_promo_valid`` says whether the promo counts on the day, ``_uses_left`` how often it could still be
    used before the run, null if unlimited. Checkpointed.
    """
    promos = F.broadcast(inp.promos.select(
        F.col("code").alias("promo_code"), "promo_id", "discount_pct", "valid_from", "valid_until",
        (F.col("max_uses") - F.col("times_used")).cast("long").alias("_uses_left")))
    in_time = F.col("promo_id").isNotNull() & utc_date("requested_at").between(F.col("valid_from"), F.col("valid_until"))
    numbered = with_positions(inp.requests, ["request_id"], out="_seq")
    return (_request_flags(numbered, inp.customers, inp.addresses)
            .join(_line_checks(inp.requests, inp.products), "request_id", "left")
            .join(promos, "promo_code", "left")
            .withColumn("_promo_valid", F.col("promo_code").isNull() | F.coalesce(in_time, F.lit(False)))
            .drop("valid_from", "valid_until").checkpoint(eager=True))


def _candidates(checked: DataFrame) -> DataFrame:
    """Requests passing every check whose promo, if any, has a use left before the run."""
    failed = F.col("length_mismatch") | F.col("unknown_customer") | F.col("unknown_address") | F.col("empty_order")
    usable = F.col("_promo_valid") & F.coalesce(F.col("_uses_left") > 0, F.lit(True))
    return checked.filter(~failed & F.col("_line_reason").isNull() & usable).select("request_id", "_seq", "promo_id", "discount_pct")


def _demand(inp: CheckoutInputs, cands: DataFrame) -> DataFrame:
    """What candidates ask for: ``(request_id, _seq, kind, rid, d, left)`` per contended product or capped promo."""
    stock = inp.products.select(F.col("product_id").alias("rid"), F.col("stock_qty").cast("long").alias("left"))
    of_products = (request_lines(inp.requests).join(cands.select("request_id", "_seq"), "request_id")
                   .groupBy("request_id", "_seq", F.col("product_id").alias("rid"))
                   .agg(F.sum("quantity").cast("long").alias("d"))
                   .join(stock, "rid").withColumn("kind", F.lit(0)))
    caps = inp.promos.filter(F.col("max_uses").isNotNull() & (F.col("discount_pct") > 0)).select(
        F.col("promo_id").alias("rid"), (F.col("max_uses") - F.col("times_used")).cast("long").alias("left"))
    of_promos = (cands.filter(F.col("promo_id").isNotNull())
                 .select("request_id", "_seq", F.col("promo_id").alias("rid"), F.lit(1).cast("long").alias("d"))
                 .join(F.broadcast(caps), "rid").withColumn("kind", F.lit(1)))
    demand = of_products.unionByName(of_promos).select("request_id", "_seq", "kind", "rid", "d", "left")
    contended = (demand.groupBy("kind", "rid", "left").agg(F.sum("d").alias("_total"))
                 .filter(F.col("_total") > F.col("left")).select("kind", "rid"))
    return demand.join(contended, ["kind", "rid"], "left_semi")


def _admit_in_turn(demand: pa.Table) -> pa.Table:
    """Settle requests one by one, in request order; ``demand`` has all that is undecided."""
    left: dict[tuple, int] = {}
    asked: dict[int, list[tuple[tuple, int]]] = {}
    for row in demand.sort_by("_seq").to_pylist():
        resource = row["kind"], row["rid"]
        left[resource] = row["left"]
        asked.setdefault(row["request_id"], []).append((resource, row["d"]))
    accepted = []
    for lines in asked.values():
        accepted.append(all(d <= left[resource] for resource, d in lines))
        for resource, d in lines if accepted[-1] else []:
            left[resource] -= d
    return pa.table({"request_id": pa.array(asked, pa.int64()), "accepted": pa.array(accepted, pa.bool_())})


def allocate(inp: CheckoutInputs, checked: DataFrame, chunk: int = 1_000_000, in_turn: int = 100_000) -> DataFrame:
    """Serial admission of the candidates among ``checked`` requests: ``(request_id, accepted)``.

    Each round settles the earliest undecided request at least, so the rounds come to an end. They
    stop once ``in_turn`` rows of demand or fewer are undecided, which fit in one task.
    """
    cands = _candidates(checked)
    undecided = _demand(inp, cands).checkpoint(eager=True)
    verdicts = []
    while undecided.count() > in_turn:
        before = running_sums_before(undecided, ["kind", "rid"], "_seq", {"_before": "d"}, chunk)
        fits = F.min(F.col("_before") + F.col("d") <= F.col("left"))
        verdict = before.groupBy("request_id").agg(
            F.when(fits, True).when(F.max(F.col("d") > F.col("left")), False).alias("accepted"))
        judged = undecided.join(verdict, "request_id").checkpoint(eager=True)
        verdicts.append(judged.filter("accepted is not null").select("request_id", "accepted").distinct())
        taken = judged.filter("accepted").groupBy("kind", "rid").agg(F.sum("d").alias("_taken"))
        undecided = (judged.filter("accepted is null").join(taken, ["kind", "rid"], "left")
                     .withColumn("left", F.col("left") - F.coalesce("_taken", F.lit(0))).select(undecided.columns))
    verdicts.append(undecided.groupBy().applyInArrow(_admit_in_turn, "request_id long, accepted boolean"))
    settled = reduce(DataFrame.union, verdicts)
    return (cands.join(settled, "request_id", "left")
            .select("request_id", F.coalesce("accepted", F.lit(True)).alias("accepted")).checkpoint(eager=True))


def allocate_stock(inp: CheckoutInputs) -> DataFrame:
    """``(request_id, accepted)`` for every candidate request."""
    return allocate(inp, check_requests(inp)).orderBy("request_id")


def place_orders(inp: CheckoutInputs, existing_orders: DataFrame, chunk: int = 1_000_000,
                 in_turn: int = 100_000) -> dict[str, DataFrame]:
    """Run checkout over all requests.

    Returns ``outcomes`` (request_id, outcome, order_id, total_amount), the new
    ``orders`` and ``lines`` to append, the ``accepted`` lines, and ``stock`` and
    ``promo_uses`` deltas per product and promo.
    """
    checked = check_requests(inp)
    decided = checked.join(allocate(inp, checked, chunk, in_turn), "request_id", "left").withColumn(
        "_acc", F.coalesce("accepted", F.lit(False)))
    # Promo uses granted before each request; only a capped promo can run out.
    uses = (decided.filter(F.col("_uses_left").isNotNull())
            .withColumn("_use", F.when(F.col("_acc") & (F.col("discount_pct") > 0), 1).otherwise(0)))
    granted = running_sums_before(uses, ["promo_id"], "_seq", {"_granted": "_use"}, chunk).select("request_id", "_granted")
    # Lines with the stock left before their request: what accepted earlier ones took.
    prices = inp.products.filter(F.col("is_active")).select("product_id", F.col("price").alias("_price"),
                                                              F.col("stock_qty").alias("_stock"))
    lines = (request_lines(inp.requests).join(decided.select("request_id", "_seq", "_acc"), "request_id")
             .join(prices, "product_id", "left"))
    same = Window.partitionBy("request_id", "product_id").orderBy("line_no")
    own = lines.withColumns({
        "_earlier": F.coalesce(F.sum("quantity").over(same.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_first": F.row_number().over(same) == 1,
        "_all": F.sum("quantity").over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    asked = (own.filter(F.col("_first") & F.col("_price").isNotNull())
             .select("request_id", "product_id", "_seq", F.when(F.col("_acc"), F.col("_all")).otherwise(0).alias("_taken")))
    before = running_sums_before(asked, ["product_id"], "_seq", {"_before": "_taken"}, chunk).select(
        "request_id", "product_id", "_before")
    left_now = F.col("_stock") - F.coalesce(F.col("_before"), F.lit(0)) - F.col("_earlier")
    code = (F.when(F.col("_price").isNull(), F.lit(0))
            .when(F.col("quantity") > left_now, F.lit(1))
            .when(F.col("quantity").isNull() | (F.col("quantity") <= 0), F.lit(2)))
    line_reason = (own.filter(~F.col("_acc")).join(before, ["request_id", "product_id"], "left")
                   .filter(code.isNotNull()).groupBy("request_id")
                   .agg(F.min(F.struct(F.col("line_no"), code.alias("code"))).alias("_first"))
                   .select("request_id", F.element_at(
                       F.array(*[F.lit(r) for r in CHECK_ORDER[-3:]]), F.col("_first.code") + 1)
                       .alias("_reason")))
    flags = decided.join(granted, "request_id", "left").join(line_reason, "request_id", "left")
    promo_ok = F.col("_promo_valid") & F.coalesce(F.col("_granted") < F.col("_uses_left"), F.lit(True))
    outcome = (F.when(F.col("_acc"), F.lit(ACCEPTED))
               .when(F.col("length_mismatch"), F.lit("length_mismatch"))
               .when(~promo_ok, F.lit("invalid_promo"))
               .when(F.col("unknown_customer"), F.lit("unknown_customer"))
               .when(F.col("unknown_address"), F.lit("unknown_address"))
               .when(F.col("empty_order"), F.lit("empty_order"))
               .otherwise(F.col("_reason")))
    # Accepted orders: ids above the stored maximum in request order, totals at current prices.
    top = existing_orders.agg(F.max("order_id")).first()[0] or 0
    # Order ids follow request order without gaps: the stored maximum plus the number
    # of accepted requests up to and including this one.
    accepted = decided.filter("_acc")
    ids = (running_sums_before(accepted.withColumn("_one", F.lit(1)), [], "_seq", {"_before": "_one"}, chunk)
           .select("request_id", (F.lit(top) + F.col("_before") + 1).cast("long").alias("order_id")))
    acc_lines = lines.filter("_acc").select("request_id", "line_no", "product_id", "quantity", F.col("_price").alias("unit_price"))
    gross = acc_lines.groupBy("request_id").agg(F.sum(line_revenue()).alias("_gross"))
    totals = (accepted.join(gross, "request_id")
              .withColumn("total_amount", F.when(F.col("discount_pct").isNotNull(),
                                                 apply_discount("_gross", "discount_pct"))
                          .otherwise(F.col("_gross").cast(MONEY)))
              .join(ids, "request_id"))
    outcomes = (flags.select("request_id", outcome.alias("outcome"))
                .join(totals.select("request_id", "order_id", "total_amount"), "request_id", "left")
                .select("request_id", "outcome", "order_id", F.col("total_amount").cast(MONEY))
                .orderBy("request_id"))
    # New headers carry only what the request decides; status and the rest take the
    # table's declared defaults.
    new_orders = apply_defaults(
        totals.select("order_id", "customer_id", "address_id", "promo_id", "total_amount", F.col("requested_at").alias("created_at")),
        "shop_orders")
    stock_taken = acc_lines.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("taken"))
    promo_uses = (accepted.filter(F.col("discount_pct") > 0).groupBy("promo_id")
                  .agg(F.count(F.lit(1)).cast("int").alias("uses")))
    new_lines = acc_lines.join(ids, "request_id").select("order_id", "line_no", "product_id", "quantity",
                                                         "unit_price")
    return {"outcomes": outcomes, "orders": new_orders, "lines": new_lines,
            "stock": stock_taken, "promo_uses": promo_uses}


def decrement_stock(products: DataFrame, stock_taken: DataFrame) -> DataFrame:
    """Products with accepted quantities subtracted from their stock."""
    return (products.join(stock_taken, "product_id", "left")
            .withColumn("stock_qty", (F.col("stock_qty") - F.coalesce(F.col("taken"), F.lit(0))).cast("int"))
            .drop("taken"))


def record_promo_usage(promos: DataFrame, promo_uses: DataFrame) -> DataFrame:
    """Promo codes with one more use per accepted discounted order."""
    return (promos.join(F.broadcast(promo_uses), "promo_id", "left")
            .withColumn("times_used", (F.col("times_used") + F.coalesce(F.col("uses"), F.lit(0))).cast("int"))
            .drop("uses"))

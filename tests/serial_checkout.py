"""A one-request-at-a-time model of checkout, used to check the distributed version."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def _load(store_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(store_dir, f"{name}.parquet"))


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NA else v


def serial_place_orders(store_dir: str) -> dict:
    requests = _load(store_dir, "order_requests").sort_values("request_id")
    customers = set(_load(store_dir, "customers")["customer_id"].dropna().astype(int))
    addresses = set(_load(store_dir, "addresses")["address_id"].dropna().astype(int))
    products = {int(r.product_id): r for r in _load(store_dir, "products").itertuples()}
    stock = {pid: int(r.stock_qty) for pid, r in products.items()}
    promos = {r.code: r for r in _load(store_dir, "promo_codes").itertuples()}
    uses = {int(r.promo_id): int(r.times_used) for r in promos.values()}
    orders = _load(store_dir, "shop_orders")
    next_id = int(orders["order_id"].max()) if len(orders) else 0
    outcomes = {}
    for r in requests.itertuples():
        p = None if r.product_ids is None else [_none(x) for x in r.product_ids]
        q = None if r.quantities is None else [_none(x) for x in r.quantities]
        code = _none(r.promo_code)
        day = pd.Timestamp(r.requested_at).tz_convert("UTC").date() if pd.Timestamp(r.requested_at).tzinfo \
            else pd.Timestamp(r.requested_at).date()
        promo = promos.get(code) if code is not None else None
        reason = None
        if p is not None and q is not None and len(p) > 0 and len(q) > 0 and len(p) != len(q):
            reason = "length_mismatch"
        elif code is not None and not (
                promo is not None and promo.valid_from <= day <= promo.valid_until
                and (_none(promo.max_uses) is None or uses[int(promo.promo_id)] < int(promo.max_uses))):
            reason = "invalid_promo"
        elif _none(r.customer_id) is None or int(r.customer_id) not in customers:
            reason = "unknown_customer"
        elif _none(r.address_id) is not None and int(r.address_id) not in addresses:
            reason = "unknown_address"
        elif p is None or q is None or len(p) == 0 or len(q) == 0:
            reason = "empty_order"
        else:
            left = {}
            for pid, qty in zip(p, q):
                prod = products.get(int(pid)) if pid is not None else None
                if prod is None or not bool(prod.is_active):
                    reason = "product_unavailable"
                    break
                have = left.get(int(pid), stock[int(pid)])
                if qty is not None and int(qty) > have:
                    reason = "insufficient_stock"
                    break
                if qty is None or int(qty) <= 0:
                    reason = "invalid_quantity"
                    break
                left[int(pid)] = have - int(qty)
        if reason is not None:
            outcomes[int(r.request_id)] = (reason, None, None)
            continue
        stock.update(left)
        gross = sum(Decimal(int(qty)) * Decimal(products[int(pid)].price) for pid, qty in zip(p, q))
        if promo is not None:
            if Decimal(promo.discount_pct) > 0:
                uses[int(promo.promo_id)] += 1
            gross = gross * (Decimal(100) - Decimal(promo.discount_pct)) / Decimal(100)
        next_id += 1
        outcomes[int(r.request_id)] = ("accepted", next_id, gross.quantize(Decimal("0.01"), ROUND_HALF_UP))
    return {"outcomes": outcomes, "stock": stock, "uses": uses}

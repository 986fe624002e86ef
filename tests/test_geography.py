"""Revenue by zip prefix against a pandas computation; medians within their rank tolerance."""

import numpy as np
import pandas as pd

from tidemark.operators import geography
from tidemark.plans.inputs import Inputs


def test_revenue_by_zip_region(spark, data_root):
    i = Inputs(spark, str(data_root / "sf0.01"))
    got = geography.revenue_by_zip_region(i.orders, i.customers, i.items, i.geolocation).toPandas()

    orders = i.orders.toPandas()
    valid = orders[orders.order_status.notna() & ~orders.order_status.isin(["canceled", "cancelled"])]
    items = i.items.toPandas()
    value = items.groupby("order_id").total_item_value.sum()
    customers = i.customers.toPandas().set_index("customer_id").customer_zip_code_prefix
    per = valid.assign(value=valid.order_id.map(value), zip=valid.customer_id.map(customers))
    expected = per.groupby("zip", dropna=False).agg(
        revenue=("value", lambda s: s.dropna().sum() if s.notna().any() else None),
        order_count=("order_id", "nunique"),
        customers=("customer_id", "nunique"),
    )
    assert len(got) == len(expected)
    for row in got.itertuples():
        key = row.zip_code_prefix if not pd.isna(row.zip_code_prefix) else np.nan
        exp = expected.loc[key] if not pd.isna(key) else expected[expected.index.isna()].iloc[0]
        assert (row.order_count, row.customers) == (exp.order_count, exp.customers)
        assert (row.revenue is None and exp.revenue is None) or float(row.revenue) == float(exp.revenue)

    geo = i.geolocation.toPandas()
    for row in got.dropna(subset=["latitude"]).itertuples():
        lats = np.sort(geo[geo.geolocation_zip_code_prefix == row.zip_code_prefix].geolocation_lat.to_numpy())
        slack = 0.01 + 1.0 / len(lats)
        strictly_below = np.searchsorted(lats, row.latitude, side="left") / len(lats)
        at_or_below = np.searchsorted(lats, row.latitude, side="right") / len(lats)
        assert strictly_below <= 0.5 + slack and at_or_below >= 0.5 - slack
    known = set(geo.geolocation_zip_code_prefix)
    assert all(pd.isna(r.latitude) == (r.zip_code_prefix not in known) for r in got.itertuples())

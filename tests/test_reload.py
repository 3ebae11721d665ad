"""A second build over the same inputs, on top of the first, changes nothing but the load time."""

from __future__ import annotations

import uuid

from panelhouse.plans.warehouse import build_warehouse
from panelhouse.schema import TABLES
from panelhouse.session import checkpoint_root
from tables import dataset


def test_reload_changes_no_row(spark, data_root):
    folder = dataset(data_root, "odd")
    root = f"{checkpoint_root(spark)}/reload-{uuid.uuid4().hex}"
    first = build_warehouse(spark, folder, root=f"{root}/first")
    second = build_warehouse(spark, folder, root=f"{root}/second", base=first)
    for name in TABLES:
        one, two = (wh.table(name).drop("loaded_at", "created_at", "updated_at") for wh in (first, second))
        assert one.exceptAll(two).isEmpty() and two.exceptAll(one).isEmpty(), name

"""Test data builders for small synthetic retail networks."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwatch.plans.applied import PRODUCT_WEEK
from shelfwatch.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

UNKNOWN_ID = 9_999


def day(day_number: float) -> datetime:
    """Return the timestamp for a day of January 2024. Out-of-range values roll over into earlier or later months."""
    return datetime(2023, 12, 31) + timedelta(days=day_number)


class Network:
    """Builder for all input tables, initialized with two active stores and one active provider. IDs start at 1."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.add("store_points", isactive=True)
        self.add("store_points", isactive=True)
        self.add("providers", isactive=True)

    def add(self, table: str, **values) -> int:
        """Add a row and return its ID. Unspecified columns are null."""
        self.rows[table].append({"id": len(self.rows[table]) + 1, **values})
        return self.rows[table][-1]["id"]

    def item(self, product: int, store: int, **overrides) -> int:
        """Add an item and return its ID. By default it is sellable and sold by count."""
        defaults = {
            "id_wunit": 1,
            "dimensiontype": 2,
            "id_provider": 1,
            "isactive": True,
        }
        return self.add(
            "product_items",
            id_product=product,
            id_storepoint=store,
            **defaults | overrides,
        )

    def offer(self, product: int, **overrides) -> int:
        """Add an offer and return its ID. By default it is active, current and sold by count."""
        defaults = {
            "isactive": True,
            "is_actual": True,
            "stock_dimensiontype": 2,
            "id_wunit": 1,
        }
        return self.add("provider_products", id_product=product, **defaults | overrides)

    def stocked_product(self, name: str | None = None) -> tuple[int, int, int]:
        """Add a product with an item in store 1 and an offer. Return the product, item and offer IDs."""
        product = self.add("products", name_product=name)
        return product, self.item(product, 1), self.offer(product)

    def store_levels(self, item: int, *events: tuple[float, int | None]) -> None:
        """Append (day, stock level) sale events to the store log in the given order."""
        for event_day, level in events:
            self.add(
                "stock_history",
                id_productitem=item,
                date_event=day(event_day),
                id_type=1,
                instock_count=level,
            )

    def hub_levels(self, offer: int, *events: tuple[float, int | None]) -> None:
        """Append (day, stock level) events to the hub log in the given order."""
        for event_day, level in events:
            self.add(
                "hub_history",
                id_providerproduct=offer,
                date_event=day(event_day),
                id_type=1,
                instock_count=level,
            )

    def write(self, folder: Path) -> str:
        """Write each table to a Parquet file with its rows in random order."""
        folder.mkdir(exist_ok=True)
        for name, ddl in SCHEMAS.items():
            schema = pa.schema(
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            )
            rows = random.Random(0).sample(self.rows[name], len(self.rows[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return str(folder)


class MessyNetwork(Network):
    """Randomly generated network with a high proportion of edge cases.

    Includes nulls, orphaned foreign keys, duplicates, zero and negative quantities, late-arriving events, and
    timestamps exactly on report boundaries or in New York's DST gap. The logs are skewed: one item and one offer
    each account for a third of their log.
    """

    def __init__(self, seed: int, n_products: int = 40) -> None:
        super().__init__()
        self._random = random.Random(seed)
        for table in ("store_points", "providers"):
            for is_active in (True, False, None):
                self.add(table, isactive=is_active)
        self.stocked_product("bags")
        for _ in range(n_products):
            self._add_product()
        self._add_log("stock_history", "id_productitem", "product_items")
        self._add_log("hub_history", "id_providerproduct", "provider_products")
        for add_rows, n_per_product in (
            (self._add_sale, 12),
            (self._add_tick_run, 8),
            (self._add_order, 25),
        ):
            for _ in range(n_per_product * n_products):
                add_rows()
        self._add_applied_corrections()

    def _pick(self, *choices):
        return self._random.choice(choices)

    def _mostly(self, default, *alternatives):
        return default if self._random.random() < 0.85 else self._pick(*alternatives)

    def _some(self, table: str) -> int:
        return self._mostly(
            self._random.randint(1, len(self.rows[table])), 1, 1, UNKNOWN_ID
        )

    def _some_time(self) -> datetime:
        boundary = self._pick(
            day(8),
            day(64),
            day(32),
            day(61),
            day(56.875),
            day(63.875),
            datetime(2024, 3, 10, 2, 30),
        )
        midnight = day(self._random.randint(-3, 68))
        return self._pick(
            boundary,
            midnight,
            midnight + timedelta(hours=21),
            *[day(self._random.uniform(-3, 68))] * 3,
        )

    def _pack(self, dimension_col: str) -> dict:
        pick, mostly = self._pick, self._mostly
        weight = pick(0.4, 1.0, 2.0, 3.0, 1500.0, 3000.0, 0.0, -1.0, None)
        return {
            dimension_col: pick(1, 1, 2, 2, 3, 4, None),
            "id_wunit": mostly(pick(1, 2), 3, None),
            "weight": weight,
        }

    def _add_product(self) -> None:
        pick, mostly = self._pick, self._mostly
        name = pick("milk", "milk", "", " pâté ", "сыр 🧀", "it's\nnew", None)
        flags = {
            "id_internal_type": mostly(None, None, None, 0),
            "deleted": mostly(False, None, None, True),
        }
        product = self.add("products", name_product=name, **flags)
        provider = pick(1, 1, 2, self._some("providers"))
        for store in self._random.choices(
            (1, 1, 2, 2, 3, 3, 4, 5, 9), k=self._random.randint(1, 7)
        ):
            flags = {
                "isactive": mostly(True, False, None),
                "isinsellout": mostly(False, None, True),
            }
            product_fk = mostly(product, product, product, UNKNOWN_ID)
            provider = mostly(provider, None, 2, 3)
            self.item(
                product_fk,
                store,
                id_provider=provider,
                **flags,
                **self._pack("dimensiontype"),
            )
        for _ in range(pick(0, 1, 1, 1, 1, 2, 2, 3)):
            flags = {
                "isactive": mostly(True, False, None),
                "is_actual": mostly(True, False, None),
            }
            terms = {
                "purchase_correctioncoef": pick(1.0, 1.5, None),
                **self._pack("stock_dimensiontype"),
            }
            self.offer(mostly(product, product, UNKNOWN_ID), **flags, **terms)
        for _ in range(pick(0, 1, 1, 2)):
            unit = pick(8, 9, 10, 11, 11, 12, 13, None)
            shelf_life = pick(0, 1, 3, 18, 19, 90, 450, 900, None)
            product_fk = mostly(product, UNKNOWN_ID)
            self.add(
                "storage_conditions",
                id_product=product_fk,
                id_shelflifewunit=unit,
                shelflife=shelf_life,
            )
        for run_date in (
            date(2024, 2, 19),
            date(2024, 2, 26),
            date(2024, 2, 28),
            date(2024, 3, 4),
        ):
            if self._random.random() < 0.9:
                metrics = {
                    "rpr": pick(199.0, 200.0, 350.0, None),
                    "pwo_total": pick(2.0, 2.0, 10.0, 15.0, 16.0, None),
                }
                self.add(
                    "weekly_dataset", id_product=product, run_date=run_date, **metrics
                )

    def _add_log(self, log_table: str, key_col: str, parent_table: str) -> None:
        pick, mostly = self._pick, self._mostly
        events = []
        for key in (*range(2, len(self.rows[parent_table]) + 1), UNKNOWN_ID):
            events += [
                (self._some_time(), key) for _ in range(pick(0, 0, 1, 2, 4, 10, 25))
            ]
            events += [
                (day(self._random.randint(0, 8)), key) for _ in range(pick(0, 1, 2))
            ]
        events += [(self._some_time(), 1) for _ in range(len(events) // 2)]
        events.sort(key=lambda event: event[0] + timedelta(days=mostly(0, 3, 10, 70)))
        for event_time, key in events:
            event = {
                key_col: key,
                "date_event": event_time,
                "instock_count": pick(0, 0, 0, 1, 2, 3, 9, 20, -2, None),
            }
            for _ in range(mostly(1, 2, 3)):
                self.add(log_table, id_type=pick(1, 1, 2, 3, 4, None), **event)
        for event in self._random.sample(self.rows[log_table], len(events) // 20):
            self.add(
                log_table,
                **{name: value for name, value in event.items() if name != "id"},
            )

    def _add_sale(self) -> None:
        item = self._some("product_items")
        start = self._some_time()
        edge_case_ends = (None, start, self._some_time(), self._some_time())
        end = self._pick(
            *edge_case_ends, *[start + timedelta(days=self._random.randint(1, 9))] * 2
        )
        for recorded_end in self._mostly([end], [end, end], [None, end]):
            self.add(
                "sale_history",
                id_productitem=item,
                date_start=start,
                date_end=recorded_end,
            )

    def _add_tick_run(self) -> None:
        item = self._some("product_items")
        tick_time = self._some_time().replace(minute=0, second=0, microsecond=0)
        for _ in range(self._random.randint(1, 8)):
            flags = {
                "ab": self._pick(True, True, False, None),
                "instant": self._pick(True, False, None),
            }
            self.add("oos_ticks", id_productitem=item, date_tick=tick_time, **flags)
            tick_time += timedelta(seconds=self._mostly(900, 0, 1200, 1201, 1800))

    def _add_applied_corrections(self) -> None:
        for weekly_row in self.rows["weekly_dataset"]:
            for _ in range(self._mostly(1, 0, 2, 3)):
                k_applied = self._mostly(
                    self._pick(1.0, 1.0, 1.5), None, 0.0, 0.8, 15.0
                )
                self.add(
                    "applied_corrections",
                    k_applied=k_applied,
                    **{key: weekly_row[key] for key in PRODUCT_WEEK},
                )

    def _add_order(self) -> None:
        pick, mostly = self._pick, self._mostly
        order_line = {
            "id_product": self._some("products"),
            "id_provider": mostly(self._some("providers"), None),
            "date_due": self._some_time(),
            "fact": pick(0.0, 6.0, 12.0, 12.0, 30.0, None),
            "purchase_nominal": pick(0.0, 1.0, 2.0, 3.0, None),
            "package_count": mostly(pick(4.0, 6.0), 0.0, None),
            "count_original": pick(7.0, 12.0, None),
        }
        for _ in range(mostly(1, 2)):
            self.add("supply_plan", **order_line)

"""The two window metrics as Spark SQL table functions::

    SELECT * FROM availability_score(TIMESTAMP_NTZ '2024-02-01', TIMESTAMP_NTZ '2024-03-01')
    SELECT * FROM sale_share_report(TIMESTAMP_NTZ '2024-02-01', TIMESTAMP_NTZ '2024-03-01', array(17, 42))

If either window bound is null, every product scores 100, has an on-sale share of 0 and a null ``pv``.

A table function's body must be SQL, and only views defined in SQL resolve catalog tables again on each call. The
logic of :mod:`~shelfwatch.plans.catalogue`, :mod:`~shelfwatch.plans.availability` and
:mod:`~shelfwatch.plans.sale_share` is therefore duplicated here; see those modules for the business rules.

A lazy function cannot materialize intermediate results, and Spark plans and runs a CTE once per reference. The score
is therefore a linear pipeline from the sorted logs to the result, carrying columns forward to avoid self-joins.
"""

from pyspark.sql import DataFrame

from shelfwatch.functions.clock import MICROSECOND
from shelfwatch.limits import MAX_ROWS_PER_KEY
from shelfwatch.operators.timeline import MAX_CUTS, MAX_LONG_KEYS
from shelfwatch.periods import TimeWindow
from shelfwatch.plans import availability, sale_share
from shelfwatch.plans.catalogue import (
    DEFAULT_QUANTUM,
    GRAMS,
    KILOGRAMS,
    SOLD_BY_COUNT,
    SOLD_BY_WEIGHT,
)
from shelfwatch.sources.tables import Tables

# A location with more than MAX_ROWS_PER_KEY events is sorted in equal-width id buckets. The bucket count is
# multiplied by this factor so that a bucket can hold this many times the average and stay within the limit.
BURST_FACTOR = 64
# Number of time buckets for the sweep over a product's intervals, which spreads a skewed product across many tasks.
TIME_SLICES = 4096

# Location key: a product in a store or at the hub. The hub uses store id 0.
_PLACE = "id_product, at_hub, id_storepoint"

_HELPER_FUNCTIONS = (
    """shelfwatch_micros(earlier TIMESTAMP_NTZ, later TIMESTAMP_NTZ) RETURNS DECIMAL(38, 0)
    RETURN (later - earlier) DIV INTERVAL 1 MICROSECOND""",
    """shelfwatch_window_micros(date_from TIMESTAMP_NTZ, date_to TIMESTAMP_NTZ) RETURNS DECIMAL(38, 0)
    RETURN IF(
        date_to <= date_from, raise_error('A window must have a positive length'), shelfwatch_micros(date_from, date_to)
    )""",
    """shelfwatch_hour(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
    RETURN moment::DATE::TIMESTAMP_NTZ + INTERVAL 1 HOUR * hour(moment)""",
    """shelfwatch_rounded_div(dividend DECIMAL(38, 0), divisor DECIMAL(38, 0)) RETURNS BIGINT
    RETURN (2 * dividend + IF(dividend < 0, -divisor, divisor)) DIV (2 * divisor)""",
    f"""shelfwatch_quantum(dimension INT, unit INT, weight DOUBLE) RETURNS DOUBLE
    RETURN CASE WHEN dimension IN {SOLD_BY_COUNT} THEN 1
                WHEN dimension = {SOLD_BY_WEIGHT} AND unit = {KILOGRAMS} THEN weight
                WHEN dimension = {SOLD_BY_WEIGHT} AND unit = {GRAMS} THEN weight / 1000 END""",
)

# Views read by the table functions. Placeholders in braces are replaced with the input table names.
_VIEWS = {
    "open_items": """
        SELECT item.*, item.isactive AND isinsellout IS NOT TRUE
                       AND deleted IS NOT TRUE AND id_internal_type IS NULL AS sellable
        FROM {product_items} item JOIN {products} product ON product.id = id_product
        SEMI JOIN {store_points} store ON store.id = id_storepoint AND store.isactive""",
    "names": """
        SELECT id AS id_product, name_product, (SELECT count_if(isactive) FROM {store_points}) AS network_size
        FROM {products}""",
    "assortment": """
        SELECT * FROM shelfwatch_names
        SEMI JOIN (SELECT DISTINCT id_product FROM shelfwatch_open_items WHERE sellable) USING (id_product)
        SEMI JOIN (SELECT DISTINCT id_product FROM {provider_products} WHERE isactive) USING (id_product)""",
    # The quanta of the locations with a sellable item or an active offer.
    "quanta": f"""
        WITH terms AS (
            SELECT id_product, FALSE AS at_hub, id_storepoint, sellable AS is_live,
                   id_wunit IS NOT NULL AND dimensiontype IS NOT NULL AS counts,
                   shelfwatch_quantum(dimensiontype, id_wunit, weight) AS amount
            FROM shelfwatch_open_items
            UNION ALL
            SELECT id_product, TRUE, 0, isactive, is_actual IS TRUE,
                   shelfwatch_quantum(stock_dimensiontype, id_wunit, weight)
            FROM {{provider_products}}
        ),
        kinds AS (
            SELECT {_PLACE}, counts, IF(counts, amount, NULL) AS quantum, count(*) AS n_rows,
                   bool_or(bool_or(is_live)) OVER place AS is_live, bool_or(counts) OVER place AS any_counts
            FROM terms
            GROUP BY {_PLACE}, counts, quantum
            WINDOW place AS (PARTITION BY {_PLACE})
        )
        SELECT {_PLACE}, coalesce(quantum, {DEFAULT_QUANTUM}D) AS quantum,
               IF(counts AND NOT at_hub, n_rows, 1) AS copies
        FROM kinds
        WHERE is_live AND counts = any_counts""",
    "owners": """
        SELECT id AS owner, id_product, FALSE AS at_hub, id_storepoint FROM {product_items}
        UNION ALL
        SELECT id, id_product, TRUE, 0 FROM {provider_products}""",
    "events": """
        SELECT FALSE AS at_hub, id_productitem AS owner, id, date_event, instock_count FROM {stock_history}
        UNION ALL
        SELECT TRUE, id_providerproduct, id, date_event, instock_count FROM {hub_history}""",
    "sales": """
        SELECT id_product, date_start, date_end
        FROM shelfwatch_open_items item
        SEMI JOIN {providers} provider ON provider.id = id_provider AND provider.isactive
        JOIN {sale_history} ON item.id = id_productitem
        WHERE sellable""",
    "ticks": "SELECT id_productitem, date_tick, ab FROM {oos_ticks}",
}

# Aggregates that propagate a location's last-event columns, which are set on only a few of its rows.
_LAST_EVENT = (
    "bool_or(has_history) AS has_history, max(level_carried_in) AS level_carried_in"
)

_AVAILABILITY_SCORE = f"""
availability_score(date_from TIMESTAMP_NTZ DEFAULT NULL, date_to TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE (id_product BIGINT, name_product STRING, psb DOUBLE)
RETURN
WITH recent_ids AS (
    SELECT at_hub, min(id) AS first_id FROM shelfwatch_events WHERE date_event >= date_from GROUP BY at_hub
),
events AS (
    SELECT /*+ BROADCAST(recent_ids) */ *, (id >= first_id) IS TRUE AS is_recent
    FROM shelfwatch_events LEFT JOIN recent_ids USING (at_hub)
    WHERE date_from < date_to
),
-- Of the events booked before the first recent one, only each owner's last can matter.
condensed AS (
    SELECT at_hub, owner, id, date_event AS date_start, instock_count FROM events WHERE is_recent
    UNION ALL
    SELECT at_hub, owner, max(id), max_by(date_event, id), max_by(instock_count, id)
    FROM events
    WHERE NOT is_recent
    GROUP BY at_hub, owner
),
busy AS (
    SELECT {_PLACE}, min(low_id) AS low_id, max(high_id) AS high_id, sum(n_events) AS n_events,
           least(ceil(sum(n_events) / {{longest_key}} * {BURST_FACTOR}), {MAX_CUTS}) AS n_slices
    FROM (
        SELECT at_hub, owner, min(id) AS low_id, max(id) AS high_id, count(*) AS n_events
        FROM events
        WHERE is_recent
        GROUP BY at_hub, owner
    )
    JOIN shelfwatch_owners USING (at_hub, owner)
    GROUP BY {_PLACE}
    HAVING n_events > {{longest_key}}
    ORDER BY n_events DESC, {_PLACE}
    LIMIT {MAX_LONG_KEYS}
),
slices AS (
    SELECT /*+ BROADCAST(busy) */ {_PLACE}, quantum, explode(sequence(1, coalesce(n_slices, 0) + 1)) AS slice
    FROM (SELECT {_PLACE}, max(quantum) AS quantum FROM shelfwatch_quanta GROUP BY {_PLACE})
    LEFT JOIN busy USING ({_PLACE})
),
placed AS (
    SELECT /*+ BROADCAST(busy) */ {_PLACE}, greatest(width_bucket(id, low_id, high_id, n_slices), 1) AS slice,
           id, date_start, instock_count, date_start < date_to AS is_before_end
    FROM condensed JOIN shelfwatch_owners USING (at_hub, owner) LEFT JOIN busy USING ({_PLACE})
),
sorted AS (
    SELECT *, lead(date_start) OVER own AS next_start, row_number() OVER own AS position,
           first(date_start) OVER so_far AS slice_start, count_if(is_before_end) OVER so_far AS n_before_end
    FROM placed JOIN slices USING ({_PLACE}, slice)
    WINDOW own AS (PARTITION BY {_PLACE}, slice ORDER BY id),
           so_far AS (PARTITION BY {_PLACE}, slice ORDER BY id ROWS UNBOUNDED PRECEDING)
),
-- Only low levels go on, and each slice's last row, which sums it up. Those of a place meet; the others stay apart.
stitched AS (
    SELECT *, coalesce(next_start, lead(slice_start) OVER in_order) AS date_end,
           IF(next_start IS NULL, sum(n_before_end) OVER together, NULL) AS last_position,
           (sum(position) OVER in_order) - position AS n_earlier
    FROM (SELECT *, IF(next_start IS NULL, 0, slice) AS lane FROM sorted)
    WHERE next_start IS NULL OR is_before_end AND coalesce(instock_count, 0) < quantum
    WINDOW together AS (PARTITION BY {_PLACE}, lane), in_order AS (PARTITION BY {_PLACE}, lane ORDER BY slice)
),
levels AS (
    SELECT {_PLACE}, id, instock_count, date_start, least(date_end, date_to) AS date_end,
           instock_count < quantum AND is_before_end AND least(date_end, date_to) >= date_from AS is_logged,
           last_position > 0 AS has_history,
           IF(is_last AND date_start <= date_from, coalesce(instock_count, 0), NULL) AS level_carried_in
    FROM (
        SELECT *, position = max(last_position - n_earlier) OVER (PARTITION BY {_PLACE}, slice) AS is_last
        FROM stitched
    )
),
-- At the hub, equal intervals count once.
intervals AS (
    SELECT {_PLACE}, date_start, date_end, is_logged, {_LAST_EVENT}
    FROM levels
    WHERE is_logged OR has_history OR level_carried_in IS NOT NULL
    GROUP BY {_PLACE}, IF(at_hub, NULL, id), instock_count, date_start, date_end, is_logged
),
-- A row that only tells of its place's last event is a step of 0.
steps AS (
    SELECT *, now * {TIME_SLICES} DIV shelfwatch_window_micros(date_from, date_to) AS slice,
           IF(at_hub, step, 0) AS hub_step
    FROM (
        SELECT *, shelfwatch_micros(date_from, greatest(date_start, date_from)) AS opens,
               shelfwatch_micros(date_from, greatest(date_start, date_end)) AS closes
        FROM intervals
    )
    LATERAL VIEW stack(2, opens, IF(is_logged, 1, 0), closes, -1) AS now, step
    WHERE is_logged OR step = 0
),
-- The hub's clock runs while it is out of stock. Here it starts anew in each slice of the window.
swept AS (
    SELECT {_PLACE}, slice, sum(step) AS n_opened, sum(-step * now) AS own, sum(-step * hub_clock) AS shared,
           bool_or(step <> 0) AS is_logged, {_LAST_EVENT}
    FROM (
        SELECT *, now * (sum(hub_step) OVER so_far) - sum(hub_step * now) OVER so_far AS hub_clock
        FROM steps
        WINDOW so_far AS (PARTITION BY id_product, slice ORDER BY now ROWS UNBOUNDED PRECEDING)
    )
    GROUP BY {_PLACE}, slice
),
-- What the clock takes over from earlier slices is linear in time, so it can be added to the sums.
logs AS (
    SELECT {_PLACE}, IF(bool_or(is_logged), sum(own), NULL) AS own_micros, {_LAST_EVENT},
           IF(bool_or(is_logged), sum(shared + coalesce(own * hub_open - n_opened * hub_own, 0)), NULL) AS shared_micros
    FROM (
        SELECT *, sum(IF(at_hub, n_opened, 0)) OVER earlier AS hub_open, sum(IF(at_hub, own, 0)) OVER earlier AS hub_own
        FROM swept
        WINDOW earlier AS (PARTITION BY id_product ORDER BY slice RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY {_PLACE}
),
states AS (
    SELECT {_PLACE}, has_history, own_micros, shared_micros, sum(copies) AS n_quanta,
           sum(IF(IF(has_history, level_carried_in, 0) < quantum, copies, 0)) AS n_out_by_last_event,
           sum(IF(quantum > 0, copies, 0)) AS n_out_without_history
    FROM shelfwatch_quanta LEFT JOIN logs USING ({_PLACE})
    GROUP BY ALL
),
sides AS (
    SELECT *, first(IF(at_hub, store, NULL), TRUE) OVER (PARTITION BY id_product) AS hub
    FROM (SELECT id_product, at_hub, struct(*) AS store FROM states)
),
lost AS (
    SELECT id_product, sum(
        coalesce(
            IF(hub.own_micros IS NULL, store.own_micros, store.shared_micros), hub.own_micros, window_micros
        )
        * IF(store.own_micros IS NULL, store.n_out_by_last_event, store.n_quanta)
        * CASE WHEN hub.own_micros IS NOT NULL THEN hub.n_quanta
               WHEN store.has_history THEN hub.n_out_by_last_event
               ELSE hub.n_out_without_history END
    ) AS lost_micros, max(window_micros) AS window_micros
    FROM (SELECT *, shelfwatch_window_micros(date_from, date_to) AS window_micros FROM sides)
    WHERE NOT at_hub AND hub IS NOT NULL
    GROUP BY id_product
)
SELECT id_product, name_product, 100 * (1 - coalesce(lost_micros::DOUBLE / (window_micros * network_size)::DOUBLE, 0))
FROM lost JOIN shelfwatch_names USING (id_product)
"""

_SALE_SHARE_REPORT = f"""
sale_share_report(
    date_from TIMESTAMP_NTZ DEFAULT NULL, date_to TIMESTAMP_NTZ DEFAULT NULL, product_ids ARRAY<BIGINT> DEFAULT NULL
)
RETURNS TABLE (id_product BIGINT, name_product STRING, pv_ab DOUBLE, pv DOUBLE)
RETURN
WITH clamped AS (
    SELECT id_product,
           IF(date_start < date_from AND (date_end <= date_from OR date_end = date_to) IS NOT TRUE,
              shelfwatch_hour(date_from), date_start) AS new_start,
           IF(date_start < date_to AND (date_end <= date_to) IS NOT TRUE, shelfwatch_hour(date_to), date_end) AS new_end
    FROM shelfwatch_sales
),
sales AS (
    SELECT id_product, sum(micros) AS sale_micros
    FROM (SELECT *, shelfwatch_micros(new_start, new_end) AS micros FROM clamped)
    WHERE new_start >= date_from AND new_end <= date_to
    GROUP BY id_product
),
item_ticks AS (
    SELECT FALSE AS at_hub, id_productitem AS owner, count_if(ab) AS n_ab
    FROM shelfwatch_ticks
    WHERE date_tick >= date_from AND date_tick < date_to
    GROUP BY id_productitem
),
store_ticks AS (
    SELECT id_product, shelfwatch_rounded_div(
        n_ab::DECIMAL(38, 0) * 10000 * {sale_share.TICK // MICROSECOND}, shelfwatch_window_micros(date_from, date_to)
    ) AS hundredths
    FROM (
        SELECT id_product, sum(n_ab) AS n_ab
        FROM item_ticks JOIN shelfwatch_owners USING (at_hub, owner)
        GROUP BY id_product, id_storepoint
    )
),
shares AS (
    SELECT id_product, name_product, network_size, ab_hundredths, coalesce(shelfwatch_rounded_div(
        coalesce(sale_micros, 0) * 10000, shelfwatch_window_micros(date_from, date_to) * network_size
    ), 0) AS on_sale
    FROM shelfwatch_assortment
    LEFT JOIN sales USING (id_product)
    LEFT JOIN (SELECT id_product, sum(hundredths) AS ab_hundredths FROM store_ticks GROUP BY ALL) USING (id_product)
    WHERE product_ids IS NULL OR array_contains(product_ids, id_product)
)
SELECT id_product, name_product, on_sale / 100, IF(remaining < 0, 0, remaining / 100)
FROM (SELECT *, shelfwatch_rounded_div(on_sale * network_size - ab_hundredths, network_size) AS remaining FROM shares)
"""


def register(tables: Tables) -> None:
    """Make ``availability_score`` and ``sale_share_report`` callable in the session's SQL.

    Nothing is computed until a call. Tables from a catalog are then read as they are at that time, and others with
    the files that they had when they were opened. The longest key that one task sorts is the session's of now.
    """
    spark = tables.spark
    sources = dict(tables.catalog_names)
    inputs = {*availability.INPUTS, *sale_share.INPUTS}
    tables.check(inputs)
    for name in inputs - sources.keys():
        sources[name] = f"shelfwatch_{name}"
        getattr(tables, name).createOrReplaceTempView(sources[name])
    for definition in _HELPER_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
    for name, definition in _VIEWS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW shelfwatch_{name} AS {definition.format_map(sources)}"
        )
    for definition in (
        _AVAILABILITY_SCORE.format(longest_key=MAX_ROWS_PER_KEY.of(spark)),
        _SALE_SHARE_REPORT,
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def query_joined_metrics(
    tables: Tables, named_windows: dict[str, TimeWindow | None]
) -> DataFrame:
    """Query and join both table functions for each named window. A None window calls them without arguments."""
    register(tables)
    queries = []
    for window in named_windows.values():
        arguments = (
            ""
            if window is None
            else f"TIMESTAMP_NTZ '{window.start}', TIMESTAMP_NTZ '{window.end}'"
        )
        queries.append(f"""
            SELECT ? AS call_kind, id_product, score.name_product, psb, pv_ab, pv
            FROM availability_score({arguments}) AS score JOIN sale_share_report({arguments}) USING (id_product)
        """)
    return tables.spark.sql("UNION ALL".join(queries), args=list(named_windows))

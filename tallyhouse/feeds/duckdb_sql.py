"""The feed queries stated in plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from tallyhouse.functions.duckdb_sql import round_to_cents, strip

# A page's array of records, as JSON. Null if the page is unusable.
RECORDS = """
    CASE WHEN http_status = 200 AND json_valid(body) THEN CASE
        WHEN feed = 'carts' AND json_type(body, '$.carts') = 'ARRAY'
            THEN json_extract(body, '$.carts[*]')
        WHEN feed IN ('products', 'users') AND json_type(body) = 'ARRAY'
            THEN json_extract(body, '$[*]')
    END END"""


def _records_sql(feed: str) -> str:
    return f"""(
        SELECT page_id, fetched_at, unnest(records) AS r, generate_subscripts(records, 1) AS place
        FROM (SELECT page_id, fetched_at, {RECORDS} AS records FROM feed_pages WHERE feed = '{feed}'))"""


LATEST_FIRST = "ORDER BY fetched_at DESC, page_id DESC, place DESC"

PRODUCT_SIGHTINGS = f"""(
    SELECT (r->>'id')::BIGINT AS product_id, {strip("r->>'title'")} AS title,
        {round_to_cents("r->>'price'")} AS price, r->>'category' AS category, fetched_at, page_id, place
    FROM {_records_sql("products")})"""

PRODUCT_FEED_INGEST = f"""
    SELECT * FROM new_products
    UNION ALL SELECT product_id, title, price, category FROM {PRODUCT_SIGHTINGS}"""

PRODUCT_FEED_UPSERT = f"""
    SELECT product_id, title, price, category,
        CASE count(page_id) OVER product
            WHEN 0 THEN 'table' WHEN count(*) OVER product THEN 'feed' ELSE 'both' END AS origin
    FROM (SELECT * FROM new_products UNION ALL BY NAME SELECT * FROM {PRODUCT_SIGHTINGS})
    WHERE product_id IS NOT NULL
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY row_number() OVER (product {LATEST_FIRST}, price DESC, title DESC, category DESC) = 1"""

PRODUCT_PRICE_HISTORY = f"""
    WITH marked AS (
        SELECT *, price IS DISTINCT FROM lag(price) OVER seen AS starts,
            row_number() OVER seen AS nth, count(*) OVER (PARTITION BY product_id) AS total
        FROM {PRODUCT_SIGHTINGS} WHERE product_id IS NOT NULL AND price IS NOT NULL
        WINDOW seen AS (PARTITION BY product_id ORDER BY fetched_at, page_id, place))
    SELECT product_id, (row_number() OVER versions)::INT AS version_no, price,
        fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to,
        coalesce(lead(nth) OVER versions, total + 1) - nth AS sightings
    FROM marked WHERE starts WINDOW versions AS (PARTITION BY product_id ORDER BY nth)"""

USERS_JSON_TO_CSV = f"""
    SELECT r->>'$.address.geolocation.lat' AS address__geolocation__lat,
        r->>'$.address.geolocation.long' AS address__geolocation__long,
        r->>'$.address.city' AS address__city, r->>'$.address.street' AS address__street,
        (r->>'$.address.number')::BIGINT AS address__number,
        r->>'$.address.zipcode' AS address__zipcode, (r->>'id')::BIGINT AS id,
        r->>'email' AS email, r->>'username' AS username, r->>'password' AS password,
        r->>'$.name.firstname' AS name__firstname, r->>'$.name.lastname' AS name__lastname,
        r->>'phone' AS phone, (r->>'__v')::BIGINT AS __v
    FROM {_records_sql("users")}"""

# Every line `l` of every cart `r`. A cart without lines has one row, with a null line.
_CART_ROWS = f"""(
    SELECT * EXCLUDE (lines), lines[position] AS l
    FROM (
        SELECT *, unnest(generate_series(1, greatest(len(lines), 1))) AS position
        FROM (SELECT *, json_extract(r, '$.products[*]') AS lines FROM {_records_sql("carts")})))"""

CART_LINES = f"""
    SELECT cart_id, position::INT AS line_position, (r->>'userId')::BIGINT AS user_id,
        (l->>'id')::BIGINT AS product_id, l->>'title' AS title, {round_to_cents("l->>'price'")} AS price,
        (l->>'quantity')::BIGINT AS quantity,
        {round_to_cents("l->>'discountedTotal'", 20)} AS discounted_total
    FROM (
        SELECT *, (r->>'id')::BIGINT AS cart_id FROM {_CART_ROWS}
        QUALIFY rank() OVER (PARTITION BY cart_id {LATEST_FIRST}) = 1)
    WHERE cart_id IS NOT NULL AND l IS NOT NULL"""

CART_TOTALS_CHECK = f"""
    WITH priced AS (
        SELECT *, (l->>'quantity')::BIGINT AS quantity, {round_to_cents("l->>'price'")} * quantity AS gross,
            coalesce({round_to_cents("l->>'discountPercentage'")}, 0) AS discount
        FROM {_CART_ROWS}),
    totals AS (
        SELECT page_id, place::INT AS cart_no, any_value(r) AS r,
            coalesce(sum(gross), 0)::DECIMAL(20,2) AS total,
            coalesce(sum(round(gross::DECIMAL(20,2) * (100 - discount) * 0.01, 2)), 0)::DECIMAL(20,2)
                AS discounted_total,
            count(l) AS total_products, coalesce(sum(quantity), 0)::BIGINT AS total_quantity
        FROM priced GROUP BY page_id, place)
    SELECT page_id, cart_no, (r->>'id')::BIGINT AS cart_id,
        total, discounted_total, total_products, total_quantity,
        coalesce(total = {round_to_cents("r->>'total'", 20)}
            AND discounted_total = {round_to_cents("r->>'discountedTotal'", 20)}
            AND total_products = (r->>'totalProducts')::BIGINT
            AND total_quantity = (r->>'totalQuantity')::BIGINT, false) AS totals_match
    FROM totals"""

CARTS_JSON_TO_CSV = f"""
    WITH pages AS (
        SELECT page_id, json_extract_string(usable_body, ['total', 'skip', 'limit']) AS paging
        FROM (
            SELECT page_id, CASE WHEN {RECORDS} IS NOT NULL THEN body END AS usable_body
            FROM feed_pages WHERE feed = 'carts')
        WHERE usable_body IS NOT NULL),
    sparse AS (
        SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place, position) AS row_no,
            CASE WHEN position = 1 THEN r END AS c, l, CASE WHEN row_no = 1 THEN paging END AS p
        FROM pages LEFT JOIN {_CART_ROWS} USING (page_id))
    SELECT page_id, row_no, (c->>'id')::BIGINT AS carts__id,
        (l->>'id')::BIGINT AS carts__products__id, l->>'title' AS carts__products__title,
        (l->>'price')::DOUBLE AS carts__products__price,
        (l->>'quantity')::BIGINT AS carts__products__quantity,
        (l->>'total')::DOUBLE AS carts__products__total,
        (l->>'discountPercentage')::DOUBLE AS carts__products__discountpercentage,
        (l->>'discountedTotal')::DOUBLE AS carts__products__discountedtotal,
        l->>'thumbnail' AS carts__products__thumbnail, (c->>'total')::DOUBLE AS carts__total,
        (c->>'discountedTotal')::DOUBLE AS carts__discountedtotal,
        (c->>'userId')::BIGINT AS carts__userid,
        (c->>'totalProducts')::BIGINT AS carts__totalproducts,
        (c->>'totalQuantity')::BIGINT AS carts__totalquantity,
        p[1]::BIGINT AS page_total, p[2]::BIGINT AS page_skip, p[3]::BIGINT AS page_limit
    FROM sparse"""

CART_EXPORT_FILL_DOWN = """
    WITH placed AS (
        SELECT *, min(line_no) OVER so_far AS file_start,
            max(CASE WHEN carts__id IS NOT NULL THEN line_no END) OVER so_far AS cart_start
        FROM orders_new WINDOW so_far AS (PARTITION BY file_name ORDER BY line_no))
    SELECT own.line_no, own.file_name, cart.carts__id,
        CASE WHEN cart_start IS NOT NULL
            THEN row_number() OVER (PARTITION BY cart_start ORDER BY own.line_no) END AS line_position,
        own.carts__products__id, cart.carts__userid, cart.carts__total, cart.carts__discountedtotal,
        cart.carts__totalproducts, cart.carts__totalquantity,
        head.page_total, head.page_skip, head.page_limit
    FROM placed own JOIN orders_new head ON head.line_no = file_start
        LEFT JOIN orders_new cart ON cart.line_no = cart_start"""

_BASKETS = f"""
    items AS MATERIALIZED (
        SELECT DISTINCT cart_id, product_id FROM ({CART_LINES}) WHERE product_id IS NOT NULL),
    baskets AS (SELECT count(DISTINCT cart_id) AS n FROM items),
    supports AS (SELECT product_id, count(*) AS carts FROM items GROUP BY product_id)"""

CART_PRODUCT_PAIRS = f"""
    WITH {_BASKETS},
    held AS (SELECT * FROM items JOIN supports USING (product_id))
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_carts,
        a.carts AS carts_a, b.carts AS carts_b,
        count(*) * (SELECT n FROM baskets) / (a.carts * b.carts) AS lift
    FROM held a JOIN held b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
    GROUP BY a.product_id, b.product_id, a.carts, b.carts HAVING count(*) >= 2"""

CART_FREQUENT_PRODUCT_SETS = f"""
    WITH RECURSIVE {_BASKETS},
    frequent AS (
        SELECT [product_id] AS products, list(cart_id) AS carts
        FROM items GROUP BY product_id
        HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM baskets)
        UNION ALL
        SELECT list_append(products, product_id), list(cart_id)
        FROM (SELECT products, unnest(carts) AS cart_id FROM frequent) JOIN items USING (cart_id)
        WHERE product_id > products[-1] GROUP BY products, product_id
        HAVING count(*) >= 5 AND count(*) * 1000 >= (SELECT n FROM baskets))
    SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
        len(carts) AS cart_count, len(carts) / (SELECT n FROM baskets) AS support
    FROM frequent"""

CART_SALES_MART = f"""
    WITH exported AS (
        SELECT *, max(CASE WHEN carts__id NOTNULL THEN line_no END)
            OVER (PARTITION BY file_name ORDER BY line_no) AS cart_start
        FROM orders_new),
    last_starts AS (
        SELECT line_no AS cart_start, carts__id AS cart_id, carts__userid AS user_id FROM orders_new
        ANTI JOIN {_records_sql("carts")} ON carts__id = (r->>'id')::BIGINT
        WHERE carts__id NOTNULL QUALIFY line_no = max(line_no) OVER (PARTITION BY carts__id)),
    lines AS (
        SELECT cart_id, user_id, product_id, price, quantity, discounted_total FROM ({CART_LINES})
        UNION ALL
        SELECT cart_id, user_id, carts__products__id, {round_to_cents("carts__products__price", 20)},
            carts__products__quantity, {round_to_cents("carts__products__discountedtotal", 20)}
        FROM exported JOIN last_starts USING (cart_start))
    SELECT category, (SELECT min(address__city) FROM new_customers WHERE id = user_id) AS city,
        count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS buyers,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(lines.price * quantity), 0)::DECIMAL(20,2) AS gross_revenue,
        coalesce(sum(discounted_total), 0)::DECIMAL(20,2) AS net_revenue
    FROM lines LEFT JOIN ({PRODUCT_FEED_UPSERT}) USING (product_id)
    WHERE product_id NOTNULL GROUP BY category, city"""

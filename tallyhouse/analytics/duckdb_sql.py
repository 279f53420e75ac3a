"""The analytical queries stated in plain SQL for DuckDB. The tests compare the two."""

from __future__ import annotations

from tallyhouse.functions.duckdb_sql import pct_change, strip

_COMPLETED = "(SELECT * FROM shop_orders WHERE status = 'completed')"
_REVENUE = "sum(total_amount)::DECIMAL(20,2)"

REVENUE_BY_CATEGORY = f"""
    SELECT category, {_REVENUE} AS total_revenue
    FROM {_COMPLETED} JOIN shop_products USING (product_id)
    GROUP BY category ORDER BY total_revenue DESC NULLS FIRST, category NULLS LAST"""

TOP_CUSTOMERS = f"""
    SELECT customer_id, name, {_REVENUE} AS total_spent
    FROM {_COMPLETED} JOIN shop_customers USING (customer_id)
    GROUP BY customer_id, name ORDER BY total_spent DESC NULLS FIRST, customer_id LIMIT 5"""

ORDER_STATUS_COUNTS = """
    SELECT status, count(*) AS order_count
    FROM shop_orders GROUP BY status ORDER BY order_count DESC, status NULLS LAST"""

MONTHLY_REVENUE_CHANGE = f"""
    SELECT *, {pct_change("monthly_revenue", "prev_month_revenue")} AS revenue_change_pct
    FROM (
        SELECT *, lag(monthly_revenue) OVER (ORDER BY month NULLS LAST) AS prev_month_revenue
        FROM (
            SELECT strftime(order_date, '%Y-%m') AS month, {_REVENUE} AS monthly_revenue
            FROM {_COMPLETED} GROUP BY month))
    ORDER BY month NULLS LAST"""

COMPLETED_ORDERS_SORTED = f"""
    SELECT row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, order_id) AS sort_position,
        order_id, customer_id, order_date, total_amount
    FROM {_COMPLETED}"""

WEEKLY_CATEGORY_REVENUE = f"""
    WITH weeks AS (
        SELECT category, date_trunc('week', order_date)::DATE AS week_start,
            count(*) AS order_count, {_REVENUE} AS revenue
        FROM {_COMPLETED} JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL GROUP BY ALL)
    SELECT w.*, p.revenue AS prev_week_revenue,
        {pct_change("w.revenue", "p.revenue")} AS revenue_change_pct
    FROM weeks w LEFT JOIN weeks p
        ON p.category IS NOT DISTINCT FROM w.category AND p.week_start = w.week_start - 7"""

TOP_PRODUCTS_BY_CATEGORY = f"""
    SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS revenue_rank,
        revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS revenue_share
    FROM (
        SELECT category, product_id, name, {_REVENUE} AS revenue
        FROM {_COMPLETED} JOIN shop_products USING (product_id)
        WHERE total_amount IS NOT NULL GROUP BY ALL)
    QUALIFY revenue_rank <= 3"""

COHORT_RETENTION = f"""
    WITH bought AS (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS cohort
        FROM {_COMPLETED} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
    sizes AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY cohort)
    SELECT strftime(cohort, '%Y-%m') AS cohort_month,
        date_diff('month', cohort, order_date)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, cohort_size,
        active_customers / cohort_size AS retention, {_REVENUE} AS revenue
    FROM bought JOIN sizes USING (cohort) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_ORDERS = """
    SELECT name, order_id, order_date FROM shop_orders JOIN shop_customers USING (customer_id)"""

ORDER_STAGE = """
    SELECT order_id, coalesce(MAP {'shipped': 'Completed', 'pending': 'In Progress'}[status], 'Other')
        AS order_stage
    FROM shop_orders"""

ORDER_SEQUENCE = """
    SELECT customer_id, order_id, order_date, row_number() OVER history AS row_num
    FROM shop_orders
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id)"""

CUSTOMER_SPENDING = """
    SELECT customer_id, sum(amount)::BIGINT AS total_spent
    FROM shop_payments JOIN shop_orders USING (order_id) GROUP BY ALL"""

SPENDING_RANK = f"""
    SELECT *, rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS rank_spending
    FROM ({CUSTOMER_SPENDING})"""

TOP_RANKED_SPENDERS = f"{SPENDING_RANK} QUALIFY rank_spending <= 3"

RUNNING_TOTAL_BY_ORDER = """
    SELECT order_id, payment_date, amount, (sum(amount) OVER ledger)::BIGINT AS running_total
    FROM shop_payments WINDOW ledger AS (PARTITION BY order_id ORDER BY payment_date NULLS FIRST)"""

ORDER_PAYMENT_NEIGHBORS = """
    SELECT payment_id, order_id, payment_date, amount,
        lead(payment_date) OVER ledger AS next_payment, lag(amount) OVER ledger AS prev_amount
    FROM shop_payments
    WINDOW ledger AS (PARTITION BY order_id ORDER BY payment_date NULLS FIRST, payment_id)"""

ORDER_PAYMENT_RECONCILIATION = """
    SELECT order_id, total_amount, count(payment_id) AS payment_count,
        coalesce(sum(amount), 0)::BIGINT AS paid, (total_amount - paid)::DECIMAL(20,2) AS balance,
        CASE WHEN count(shop_orders.order_id) = 0 THEN 'no order'
            WHEN total_amount IS NULL THEN 'no total'
            WHEN balance > -1 AND balance < 1 THEN 'settled'
            WHEN payment_count = 0 THEN 'unpaid'
            WHEN balance > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS outcome
    FROM shop_orders FULL JOIN shop_payments USING (order_id) GROUP BY 1, 2"""

DUPLICATE_CHARGES = """
    SELECT order_id, payment_date, method, amount, min(payment_id) AS first_payment_id,
        count(*) AS charges, (sum(amount) - amount)::BIGINT AS overcharged
    FROM shop_payments WHERE amount > 0 AND order_id IS NOT NULL AND payment_date IS NOT NULL
    GROUP BY order_id, payment_date, method, amount HAVING count(*) > 1"""

CUSTOMER_ORDER_SUMMARY = f"""
    WITH favourites AS (
        SELECT customer_id, category AS top_category
        FROM shop_orders JOIN shop_products USING (product_id)
        WHERE category IS NOT NULL GROUP BY customer_id, category
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, category) = 1)
    SELECT customer_id, count(order_id) AS order_count,
        min(order_date) AS first_order_date, max(order_date) AS last_order_date,
        coalesce(sum(total_amount) FILTER (status = 'completed'), 0)::DECIMAL(20,2)
            AS completed_revenue,
        coalesce(total_spent, 0) AS total_paid, top_category
    FROM shop_customers LEFT JOIN shop_orders USING (customer_id)
        LEFT JOIN ({CUSTOMER_SPENDING}) USING (customer_id) LEFT JOIN favourites USING (customer_id)
    GROUP BY ALL"""

CUSTOMER_PAYMENT_STATUS = """
    SELECT name__firstname, name__lastname, amount, method, status
    FROM new_customers JOIN new_payments ON id = customer_id"""

CUSTOMER_PAYMENTS_INNER = f"SELECT * EXCLUDE (status) FROM ({CUSTOMER_PAYMENT_STATUS})"

CUSTOMER_PAYMENTS_LEFT = """
    SELECT name__firstname, name__lastname, amount, method
    FROM new_customers LEFT JOIN new_payments ON id = customer_id"""

CUSTOMER_PAYMENTS_RIGHT = """
    SELECT id AS customer_id, name__firstname, amount
    FROM new_customers RIGHT JOIN new_payments ON id = new_payments.customer_id"""

CUSTOMER_PAYMENTS_UNION = """
    SELECT DISTINCT id AS customer_id, name__firstname, amount
    FROM new_customers FULL JOIN new_payments ON id = new_payments.customer_id"""

_TOTAL_PAID = """
    (SELECT customer_id, sum(amount)::DECIMAL(20,2) AS total_paid FROM new_payments GROUP BY ALL)"""

CUSTOMER_TOTAL_PAID = f"""
    SELECT name__firstname, name__lastname, total_paid
    FROM new_customers JOIN {_TOTAL_PAID} ON id = customer_id"""

CUSTOMERS_OVER_THRESHOLD = f"{CUSTOMER_TOTAL_PAID} WHERE total_paid > 200"

PAID_RANK = f"""
    SELECT *, rank() OVER (ORDER BY total_paid DESC NULLS LAST) AS rank_position FROM {_TOTAL_PAID}"""

TOTAL_BY_METHOD = """
    SELECT method, sum(amount)::DECIMAL(20,2) AS total_amount FROM new_payments GROUP BY ALL"""

PAYMENT_AMOUNT_BANDS = """
    SELECT payment_id, amount,
        if(amount >= 200, 'High', if(amount >= 100 AND amount <= 199, 'Medium', 'Low'))
            AS amount_category,
        if(amount > 300, 'High Value', if(amount >= 100, 'Medium Value', 'Low Value'))
            AS payment_category
    FROM new_payments"""

RUNNING_TOTAL_BY_CUSTOMER = """
    SELECT customer_id, payment_id, amount,
        (sum(amount) OVER history)::DECIMAL(20,2) AS running_total
    FROM new_payments WINDOW history AS (PARTITION BY customer_id ORDER BY payment_id NULLS FIRST)"""

PAYMENT_SEQUENCE = """
    SELECT customer_id, payment_id, amount, row_number() OVER history AS row_num
    FROM new_payments
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY amount DESC NULLS LAST, payment_id NULLS FIRST)"""

CUSTOMER_PAYMENT_NEIGHBORS = """
    SELECT customer_id, payment_id, amount,
        lead(amount) OVER history AS next_payment, lag(amount) OVER history AS previous_payment
    FROM new_payments
    WINDOW history AS (
        PARTITION BY customer_id ORDER BY payment_id NULLS FIRST, amount NULLS FIRST)"""

RANK_IN_METHOD = """
    SELECT method, payment_id, amount, rank() OVER by_amount AS rank_in_method
    FROM new_payments WINDOW by_amount AS (PARTITION BY method ORDER BY amount DESC NULLS LAST)"""

_PRICE_RANK = "dense_rank() OVER (ORDER BY price DESC NULLS LAST) AS price_rank"

PRODUCT_PRICE_RANK = f"SELECT product_id, name, price, {_PRICE_RANK} FROM shop_products"

FEED_PRICE_RANK = f"SELECT title, price, {_PRICE_RANK} FROM new_products"

AVG_PRICE_BY_CATEGORY = """
    SELECT category, round(sum(price) * 1000000 / count(price)) / 1000000 AS avg_price
    FROM new_products GROUP BY ALL"""

LINKED_CUSTOMER_ACCOUNTS = f"""
    WITH RECURSIVE contacts AS (
        SELECT id, 'email' AS kind, lower({strip("email")}) AS contact FROM new_customers
        UNION SELECT id, 'phone', {strip("phone")} FROM new_customers),
    links AS (
        SELECT a.id, b.id AS other
        FROM contacts a JOIN contacts b USING (kind, contact)
        WHERE contact <> '' AND a.id <> b.id),
    reach AS (
        SELECT id, id AS reached FROM new_customers WHERE id IS NOT NULL
        UNION SELECT reach.id, other FROM reach JOIN links ON links.id = reached)
    SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id"""

RECEIVABLES_AGING = """
    WITH owed AS (
        SELECT * FROM shop_orders
        WHERE order_date NOTNULL AND total_amount NOTNULL AND status IS DISTINCT FROM 'cancelled'),
    balances AS (
        SELECT month_end, month_end - order_date AS age,
            total_amount - coalesce(sum(amount), 0)::BIGINT AS balance
        FROM (SELECT DISTINCT last_day(order_date) AS month_end FROM owed)
        JOIN owed ON order_date <= month_end
        LEFT JOIN shop_payments p ON p.order_id = owed.order_id AND payment_date <= month_end
        GROUP BY month_end, owed.order_id, order_date, total_amount)
    SELECT month_end,
        CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            ELSE 'over 90' END AS age_band,
        count(*) AS open_orders, sum(balance)::DECIMAL(20,2) AS open_amount
    FROM balances WHERE balance >= 1 GROUP BY ALL"""

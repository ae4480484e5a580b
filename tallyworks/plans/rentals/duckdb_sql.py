"""DuckDB reference queries that produce the expected results for the rental query tests."""

FILM_CATEGORY_CTE = """film_category AS (
    SELECT DISTINCT film_id, category_name
    FROM (SELECT film_id, unnest(categories) AS category_name FROM film)
    WHERE category_name IS NOT NULL)"""

CALLS_CTE = """calls AS (
    SELECT rental_id, concat(last_name, ', ', first_name) AS customer, phone, title
    FROM rental JOIN renter USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE return_date IS NULL AND rental_date < TIMESTAMP '2022-07-15' AND address_id IS NOT NULL)"""

FILM_WORDS_CTE = r"""film_words AS (
    SELECT *, regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}]+')
           || regexp_extract_all(lower(coalesce(description, '')), '[\p{L}\p{N}]+') AS words
    FROM film)"""

ACTOR_LINKS_CTE = """credits AS (SELECT DISTINCT actor_id, film_id FROM film_actor JOIN actor USING (actor_id)),
links AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS other_id
    FROM credits a JOIN credits b ON a.film_id = b.film_id AND a.actor_id <> b.actor_id)"""

FILMS_PER_CATEGORY = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, count(*) AS film_count FROM film_category GROUP BY 1 ORDER BY 2 DESC, 1"""

FILMS_NOT_IN_INVENTORY = """
SELECT title AS non_inventory_films FROM film LEFT JOIN inventory USING (film_id) WHERE inventory_id IS NULL"""

FILM_STOCK_LEVELS = """
SELECT film_id, title, count(inventory_id) AS copies, count(DISTINCT store_id) AS stores
FROM film LEFT JOIN inventory USING (film_id) GROUP BY 1, 2"""

TOP_ACTORS_BY_RENTALS = """
SELECT concat(first_name, ' ', last_name) AS actor, count(*) AS rental_amount
FROM actor JOIN film_actor USING (actor_id) JOIN inventory USING (film_id) JOIN rental USING (inventory_id)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

TOP_ACTORS_IN_CATEGORY = """
WITH counts AS (
    SELECT concat(first_name, ' ', last_name) AS name, count(*) AS credits
    FROM actor JOIN film_actor USING (actor_id) JOIN film USING (film_id)
    WHERE list_contains(categories, 'Children') GROUP BY 1)
SELECT name AS actor, row_number() OVER (ORDER BY credits DESC, name) AS children_category_played_rank,
       credits AS played_in_children_category
FROM counts ORDER BY 2 LIMIT 3"""

TOP_ACTORS_PER_CATEGORY = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, actor_id,
       row_number() OVER (PARTITION BY category_name ORDER BY count(*) DESC, actor_id) AS actor_rank,
       first_name, last_name, count(*) AS rentals, count(DISTINCT film_id) AS films_rented
FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
JOIN (SELECT DISTINCT * FROM film_actor) USING (film_id) JOIN actor USING (actor_id)
GROUP BY category_name, actor_id, first_name, last_name QUALIFY actor_rank <= 3"""

TOP_REVENUE_CATEGORY = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, sum(amount)::DECIMAL(22, 2) AS total_sales
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
GROUP BY 1 QUALIFY dense_rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) = 1"""

TOP_REVENUE_CATEGORY_AS_WRITTEN = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, sum(amount)::DECIMAL(22, 2) AS total_sales
FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
JOIN payment ON payment.rental_id = rental.inventory_id
GROUP BY 1 QUALIFY dense_rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) = 1"""

CATEGORY_MONTHLY_REVENUE = f"""
WITH {FILM_CATEGORY_CTE},
months AS (
    SELECT category_name, date_trunc('month', payment_date) AS month, sum(amount)::DECIMAL(22, 2) AS revenue
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
    WHERE amount IS NOT NULL GROUP BY 1, 2)
SELECT this.category_name, strftime(this.month, '%Y-%m') AS payment_month, this.revenue,
       dense_rank() OVER (PARTITION BY this.month ORDER BY this.revenue DESC) AS revenue_rank,
       previous.revenue AS previous_revenue,
       sum(this.revenue) OVER (PARTITION BY this.category_name ORDER BY this.month)::DECIMAL(32, 2) AS revenue_to_date
FROM months this LEFT JOIN months previous
  ON previous.category_name = this.category_name AND previous.month + INTERVAL 1 MONTH = this.month"""

STORE_REVENUE_ROLLUP = """
WITH located AS (
    SELECT store_id, strftime(payment_date, '%Y-%m') AS payment_month, payment.customer_id, amount
    FROM payment LEFT JOIN rental USING (rental_id) LEFT JOIN inventory USING (inventory_id))
SELECT CASE grouping(store_id, payment_month)
           WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' WHEN 2 THEN 'month' ELSE 'total' END AS grain,
       store_id, payment_month, count(*) AS payments, count(DISTINCT customer_id) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM located GROUP BY CUBE (store_id, payment_month) HAVING count(*) > 0"""

MONTH_PARTITIONED_TABLE = """
SELECT CASE WHEN payment_date >= TIMESTAMP '2022-01-01' AND payment_date < TIMESTAMP '2022-08-01'
            THEN strftime(payment_date, '%Y-%m') ELSE 'rejected' END AS payment_month,
       count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM payment GROUP BY 1"""

PAYMENT_RANGE_READ = """
SELECT payment_date::DATE AS payment_day, count(*) AS payments, count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payment WHERE payment_date >= TIMESTAMP '2022-03-15 12:00:00' AND payment_date < TIMESTAMP '2022-05-10'
GROUP BY 1"""

DUPLICATE_PAYMENTS = """
WITH gaps AS (
    SELECT payment_id, rental_id, amount, lag(payment_id) OVER same AS previous_payment_id,
           epoch_us(payment_date) - epoch_us(lag(payment_date) OVER same) AS gap
    FROM payment WHERE rental_id IS NOT NULL AND amount > 0
    WINDOW same AS (PARTITION BY rental_id, amount ORDER BY payment_date, payment_id))
SELECT * EXCLUDE (gap), gap // 1000000 AS gap_seconds FROM gaps WHERE gap <= 60000000"""

RENTAL_PAYMENT_RECONCILIATION = """
WITH rates AS (
    SELECT rental_id, rental_rate, true AS known
    FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)),
totals AS (
    SELECT rental_id, known, rental_rate, count(payment_id) AS payments,
           coalesce(sum(amount), 0)::DECIMAL(22, 2) AS amount_paid
    FROM rates FULL JOIN (FROM payment WHERE rental_id IS NOT NULL) USING (rental_id) GROUP BY 1, 2, 3)
SELECT rental_id,
       CASE WHEN known IS NULL THEN 'unknown_rental' WHEN payments = 0 THEN 'unpaid'
            WHEN rental_rate IS NULL THEN 'no_rate' WHEN amount_paid < rental_rate THEN 'underpaid' END AS finding,
       payments, amount_paid, rental_rate
FROM totals WHERE finding IS NOT NULL"""

LATE_RENTALS = f"""
WITH {CALLS_CTE}
SELECT customer, phone, title FROM calls ORDER BY title NULLS LAST, customer, phone NULLS LAST LIMIT 5"""

LATE_RENTALS_SORTED_EXPORT = f"""
WITH {CALLS_CTE}
SELECT rental_id, row_number() OVER (ORDER BY title NULLS LAST, customer, phone NULLS LAST, rental_id) AS line_no,
       customer, phone, title
FROM calls"""

OVERDUE_RENTALS_BY_CUSTOMER = """
WITH held AS (
    SELECT customer_id, return_date, rental_date + to_days(rental_duration) AS due
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE customer_id IS NOT NULL AND rental_date < TIMESTAMP '2022-07-15'
      AND (return_date IS NULL OR return_date > TIMESTAMP '2022-07-15'))
SELECT customer_id, count(*) AS overdue_rentals, count(*) - count(return_date) AS never_returned,
       min(due) AS earliest_due,
       (epoch_us(TIMESTAMP '2022-07-15') - epoch_us(min(due))) // 86400000000 AS days_overdue
FROM held WHERE due < TIMESTAMP '2022-07-15' GROUP BY 1"""

OVERLAPPING_RENTALS = """
SELECT later.rental_id, later.inventory_id, later.rental_date,
       earlier.rental_id AS blocking_rental_id, earlier.return_date AS blocking_return_date
FROM rental later JOIN rental earlier
  ON earlier.inventory_id = later.inventory_id
 AND (earlier.rental_date, earlier.rental_id) < (later.rental_date, later.rental_id)
WHERE earlier.return_date IS NULL OR earlier.return_date > later.rental_date
QUALIFY row_number() OVER (
    PARTITION BY later.rental_id ORDER BY earlier.return_date DESC NULLS FIRST, earlier.rental_id) = 1"""

DAILY_STOCK_UTILIZATION = """
WITH copy_days AS (
    SELECT store_id, inventory_id,
           unnest(generate_series(TIMESTAMP '2022-01-02', TIMESTAMP '2022-08-01', INTERVAL 1 DAY)) AS midnight
    FROM inventory WHERE store_id IS NOT NULL),
marked AS (
    SELECT *, EXISTS (FROM rental WHERE rental.inventory_id = copy_days.inventory_id AND rental_date < midnight
                      AND (return_date IS NULL OR return_date > midnight)) AS is_out
    FROM copy_days)
SELECT store_id, midnight::DATE - 1 AS stock_day, count(*) AS copies, count(*) FILTER (is_out) AS copies_out,
       copies_out / copies AS utilization
FROM marked GROUP BY 1, 2"""

CUSTOMER_SPEND_RANKING = """
SELECT customer_id, sum(amount)::DECIMAL(22, 2) AS total_spent,
       dense_rank() OVER (ORDER BY sum(amount) DESC) AS spend_rank,
       row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS spend_position
FROM payment WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY 1"""

REWARDS_REPORT = """
SELECT customer_id, strftime(payment_date, '%Y-%m') AS payment_month, first_name, last_name, email,
       count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS total_amount
FROM payment JOIN renter USING (customer_id) WHERE amount IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 7 AND sum(amount) >= 20"""

CUSTOMER_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(rental_date)) AS cohort,
           count(*) OVER (PARTITION BY date_trunc('month', min(rental_date))) AS cohort_size
    FROM rental WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, rental_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM rental JOIN cohorts USING (customer_id) GROUP BY 1, 2, 4"""

DUPLICATE_CUSTOMER_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone
    FROM renter),
links AS (
    SELECT a.customer_id, b.customer_id AS other_id FROM contacts a JOIN contacts b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM contacts a JOIN contacts b USING (phone)),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM renter
    UNION SELECT other_id, origin FROM reached JOIN links USING (customer_id) WHERE origin < other_id)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY 1"""

FULLTEXT_SEARCH = f"""
WITH {FILM_WORDS_CTE}
SELECT * EXCLUDE (words) FROM film_words WHERE list_has_all(words, ['fate', 'india'])"""

FULLTEXT_INDEX_BUILD = f"""
WITH {FILM_WORDS_CTE}
SELECT term, film_id, count(*) AS occurrences, min(place)::INT AS first_position
FROM (SELECT film_id, unnest(words) AS term, generate_subscripts(words, 1) AS place FROM film_words)
GROUP BY 1, 2"""

RENTAL_INTEGRITY_AUDIT = "\nUNION ALL".join(
    f"""
SELECT '{child}.{key}' AS foreign_key, count(*) AS child_rows, count(*) - count(child.{key}) AS null_rows,
       count(child.{key}) FILTER (parent.{key} IS NULL) AS orphan_rows,
       count(DISTINCT child.{key}) FILTER (parent.{key} IS NULL) AS orphan_keys
FROM {child} child LEFT JOIN {parent} parent ON parent.{key} = child.{key}"""
    for child, key, parent in [
        ("film_actor", "actor_id", "actor"),
        ("film_actor", "film_id", "film"),
        ("inventory", "film_id", "film"),
        ("rental", "inventory_id", "inventory"),
        ("rental", "customer_id", "renter"),
        ("payment", "rental_id", "rental"),
        ("payment", "customer_id", "renter"),
    ]
)

ACTOR_COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE {ACTOR_LINKS_CTE},
reached (actor_id, origin) AS (
    SELECT actor_id, actor_id FROM actor
    UNION SELECT other_id, origin FROM reached JOIN links USING (actor_id) WHERE origin < other_id)
SELECT actor_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY 1"""

ACTOR_DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {ACTOR_LINKS_CTE},
reached (actor_id, degrees, via_actor_id) USING KEY (actor_id) AS (
    (SELECT actor_id, 0, NULL::BIGINT FROM credits GROUP BY 1 ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT other_id, min(degrees) + 1, min(actor_id) FROM reached JOIN links USING (actor_id)
    WHERE other_id NOT IN (SELECT actor_id FROM recurring.reached) GROUP BY 1)
SELECT actor_id, degrees, via_actor_id FROM actor LEFT JOIN reached USING (actor_id)"""

ACTOR_INFLUENCE_RANK = f"""
WITH RECURSIVE {ACTOR_LINKS_CTE},
scores (step, actor_id, co_stars, score) AS (
    SELECT 0, actor_id, count(*), 1::DOUBLE FROM links GROUP BY actor_id
    UNION ALL
    SELECT step + 1, other_id, count(*), 0.15 + 0.85 * sum(score / co_stars)
    FROM scores JOIN links USING (actor_id) WHERE step < 10 GROUP BY step, other_id)
SELECT actor_id, co_stars, score FROM scores WHERE step = 10"""

CO_STAR_PAIRS = f"""
WITH {ACTOR_LINKS_CTE},
rented AS (SELECT film_id, count(*) AS rentals FROM rental JOIN inventory USING (inventory_id) GROUP BY 1)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       coalesce(sum(rentals), 0)::BIGINT AS shared_rentals
FROM credits a JOIN credits b USING (film_id) LEFT JOIN rented USING (film_id)
WHERE a.actor_id < b.actor_id GROUP BY 1, 2 HAVING count(*) >= 2"""

FILMS_RENTED_TOGETHER = """
WITH items AS (
    SELECT DISTINCT customer_id, rental_date, film_id FROM rental JOIN inventory USING (inventory_id)
    WHERE customer_id IS NOT NULL AND film_id IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS checkouts FROM items)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS together,
       count(*) * (SELECT count(DISTINCT (customer_id, rental_date)) FROM items) / (a.checkouts * b.checkouts) AS lift
FROM counted a JOIN counted b USING (customer_id, rental_date)
WHERE a.film_id < b.film_id GROUP BY a.film_id, b.film_id, a.checkouts, b.checkouts HAVING count(*) >= 2"""

SIMILAR_CAST_FILMS = """
WITH casts AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size FROM (SELECT DISTINCT * FROM film_actor) QUALIFY size >= 3)
SELECT a.film_id AS film_a, b.film_id AS film_b, count(*) AS shared_actors,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b USING (actor_id)
WHERE a.film_id < b.film_id GROUP BY a.film_id, b.film_id, a.size, b.size HAVING similarity >= 0.6"""

EXACT_AUDIENCES = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, rental_month, count(*) AS rentals, count(DISTINCT customer_id) AS customers
FROM (SELECT category_name, customer_id, unnest([strftime(rental_date, '%Y-%m'), 'all']) AS rental_month
      FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
      WHERE customer_id IS NOT NULL)
GROUP BY 1, 2"""

FILM_PRICE_LIST = (
    "SELECT film_id, title, rental_rate AS price, rental_duration AS days FROM film"
)

FILMS_BY_TITLE = "SELECT title, film_id FROM film ORDER BY title NULLS LAST, film_id"

FILMS_IN_CATEGORY = (
    "SELECT film_id, title FROM film WHERE list_contains(categories, 'Children')"
)

FILM_RENTAL_COUNTS = """
SELECT film_id, title, count(*) AS rentals
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id) GROUP BY 1, 2"""

MOST_RENTED_FILMS = f"{FILM_RENTAL_COUNTS} ORDER BY rentals DESC, film_id LIMIT 10"

TOP_FILMS_PER_CATEGORY = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, film_id, title, rentals FROM ({FILM_RENTAL_COUNTS}) JOIN film_category USING (film_id)
QUALIFY rentals = max(rentals) OVER (PARTITION BY category_name)"""

CATEGORY_REVENUE_RANKING = f"""
WITH {FILM_CATEGORY_CTE}
SELECT category_name, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS revenue,
       dense_rank() OVER (ORDER BY sum(amount) DESC NULLS FIRST) AS revenue_rank
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
GROUP BY 1"""

FILM_REVENUE = """
SELECT film_id, count(*) AS payments, sum(amount)::DECIMAL(22, 2) AS revenue
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id) WHERE film_id IS NOT NULL GROUP BY 1"""

ACTOR_NAMESAKES = """
SELECT concat(first_name, ' ', last_name) AS actor, count(*) AS actors FROM actor GROUP BY 1 HAVING count(*) > 1"""

ACTOR_CREDIT_RANKING = """
SELECT actor_id, count(*) AS credits, row_number() OVER (ORDER BY count(*) DESC, actor_id) AS place
FROM film_actor GROUP BY 1"""

COPY_LIST = "SELECT inventory_id, store_id, film_id, title FROM inventory LEFT JOIN film USING (film_id)"

COPIES_NEVER_RENTED = "SELECT inventory_id, film_id, store_id FROM inventory ANTI JOIN rental USING (inventory_id)"

CUSTOMER_DIRECTORY = "SELECT customer_id, concat(last_name, ', ', first_name) AS customer, email, phone FROM renter"

CUSTOMERS_WITHOUT_ADDRESS = """
SELECT customer_id, concat(last_name, ', ', first_name) AS customer, email FROM renter WHERE address_id IS NULL"""

RENTAL_LEDGER = """
SELECT rental_id, rental_date, return_date, store_id, concat(last_name, ', ', first_name) AS customer, title
FROM rental JOIN renter USING (customer_id) JOIN inventory USING (inventory_id) JOIN film USING (film_id)"""

UNRETURNED_RENTALS = """
SELECT rental_id, rental_date, inventory_id, customer_id
FROM rental WHERE return_date IS NULL AND rental_date < TIMESTAMP '2022-07-15'"""

UNRETURNED_BY_STORE = """
SELECT store_id, count(*) AS unreturned, min(rental_date) AS out_since
FROM rental JOIN inventory USING (inventory_id) WHERE return_date IS NULL AND rental_date < current_date GROUP BY 1"""

FULLTEXT_INDEX_LOOKUP = f"""
WITH {FILM_WORDS_CTE}
SELECT film_id, len(list_filter(words, lambda word: word IN ('fate', 'india'))) AS occurrences
FROM film_words WHERE list_has_all(words, ['fate', 'india'])"""


def _foreign_key_violations_sql(
    table: str, row_id: str, column: str, parent: str, valid_parent: str
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {row_id} AS row_id, '{column}' AS column_name, {column} AS parent_id,
           if({column} IN (SELECT {column} FROM {parent}), 'rejected', 'absent') AS reason
    FROM {table} ANTI JOIN {valid_parent} USING ({column}) WHERE {column} IS NOT NULL"""


FOREIGN_KEY_LOAD = f"""
WITH bad_copies AS ({_foreign_key_violations_sql("inventory", "inventory_id", "film_id", "film", "film")}),
good_copies AS (FROM inventory ANTI JOIN bad_copies ON row_id = inventory_id),
bad_rentals AS ({_foreign_key_violations_sql("rental", "rental_id", "inventory_id", "inventory", "good_copies")}
    UNION ALL {_foreign_key_violations_sql("rental", "rental_id", "customer_id", "renter", "renter")}),
good_rentals AS (FROM rental ANTI JOIN bad_rentals ON row_id = rental_id)
FROM bad_copies UNION ALL FROM bad_rentals
UNION ALL {_foreign_key_violations_sql("film_actor", "actor_id", "actor_id", "actor", "actor")}
UNION ALL {_foreign_key_violations_sql("film_actor", "actor_id", "film_id", "film", "film")}
UNION ALL {_foreign_key_violations_sql("payment", "payment_id", "rental_id", "rental", "good_rentals")}
UNION ALL {_foreign_key_violations_sql("payment", "payment_id", "customer_id", "renter", "renter")}"""

"""Customer accounts of one person, linked by e-mail address and phone number."""
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.operators.components import connected


def contact_keys(customers: DataFrame) -> DataFrame:
    """Each account's e-mail address without regard to case, and the last ten digits of its phone number."""
    email = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    keys = F.array(F.when(email != "", F.concat(F.lit("e:"), email)), F.when(F.length(digits) >= 10, F.concat(F.lit("p:"), F.right(digits, F.lit(10)))))
    return customers.select("customer_id", F.explode(keys).alias("contact")).where("contact IS NOT NULL")


def linked_accounts(customers: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every account with its person, and the refunds paid to all accounts of that person."""
    paid = refunds.groupBy("customer_id").agg(F.count(F.lit(1)).alias("refunds"), F.sum("amount_norm").alias("value"))
    accounts = (customers.select("customer_id").join(connected(contact_keys(customers), "customer_id", "contact"), "customer_id", "left")
                .withColumn("person_id", F.coalesce("lowest", "customer_id")).drop("lowest"))
    people = (accounts.join(paid, "customer_id", "left").groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("refunds"), F.lit(0)).alias("refunds"),
                   F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(22,4)").alias("refund_value")))
    return accounts.join(people, "person_id").select("customer_id", "person_id", "accounts", "refunds", "refund_value")


# Cross-check SQL (DuckDB): follows every chain from account to account.
LINKED_ACCOUNTS_SQL = r"""WITH RECURSIVE typed AS (
  SELECT *, CASE WHEN regexp_full_match(trim(refund_amount_inr), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount_inr) AS DECIMAL(18,2)) END AS raw,
         row_number() OVER (PARTITION BY ticket_id ORDER BY CASE source_system WHEN 'helpdesk' THEN 0 WHEN 'legacy_fd' THEN 1 ELSE 2 END, export_seq) AS nr
  FROM tickets
),
paid AS (
  SELECT customer_id, count(*) AS n, sum(CASE WHEN source_system = 'legacy_fd' THEN raw * 0.01 ELSE raw END) AS v
  FROM typed WHERE nr = 1 AND raw IS NOT NULL GROUP BY customer_id
),
keys AS (
  SELECT customer_id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS k FROM customers WHERE trim(email) <> ''
  UNION SELECT customer_id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM customers
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
),
near AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM keys a JOIN keys b USING (k)),
reach AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reach r JOIN near n ON n.a = r.b),
person AS (SELECT c.customer_id, COALESCE(min(r.b), c.customer_id) AS person_id FROM customers c LEFT JOIN reach r ON r.a = c.customer_id GROUP BY c.customer_id)
SELECT p.customer_id, p.person_id, count(*) OVER w, CAST(COALESCE(sum(n) OVER w, 0) AS BIGINT), CAST(COALESCE(sum(v) OVER w, 0) AS DECIMAL(22,4))
FROM person p LEFT JOIN paid USING (customer_id) WINDOW w AS (PARTITION BY p.person_id)"""

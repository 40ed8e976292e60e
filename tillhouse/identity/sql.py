"""Independent DuckDB SQL reference queries for testing exact-match identity resolution."""

from string import ascii_lowercase, ascii_uppercase

_NORMALIZED_EMAIL = f"""if(email LIKE '%@%',
    translate(trim(email, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), NULL)"""

RECOVERED_CUSTOMERS = f"""
WITH sent AS (SELECT *, {_NORMALIZED_EMAIL} AS mailbox FROM bronze_retail)
SELECT transaction_id, email, coalesce(owners, 0) AS candidates,
    if(owners = 1, owner, NULL) AS recovered_customer_id
FROM sent LEFT JOIN (
    SELECT mailbox, count(DISTINCT customer_id) AS owners, max(customer_id) AS owner
    FROM sent GROUP BY 1) USING (mailbox)
WHERE customer_id IS NULL"""

LINKED_ACCOUNTS = f"""
WITH RECURSIVE known AS (
    SELECT customer_id, {_NORMALIZED_EMAIL} AS mailbox, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM bronze_retail WHERE customer_id IS NOT NULL),
contacts AS (
    SELECT customer_id, mailbox AS contact FROM known WHERE mailbox IS NOT NULL
    UNION SELECT customer_id, digits FROM known WHERE len(digits) = 10 AND digits <> '0000000000'),
anchored AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts),
links AS MATERIALIZED (SELECT a, b FROM anchored UNION SELECT b, a FROM anchored),
reached AS (
    SELECT DISTINCT customer_id AS origin, customer_id FROM known
    UNION SELECT origin, b FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS accounts
FROM reached GROUP BY customer_id"""

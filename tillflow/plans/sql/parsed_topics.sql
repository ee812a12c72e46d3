-- Topic payloads parsed like the Spark jobs parse them: a field that is missing,
-- null, of another JSON type or out of range is null; a document that is not a
-- JSON object gives all nulls; times 'YYYY-MM-DD HH:MM:SS[.ffffff]' are UTC.
sales_src AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time, "key",
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM sales_messages
),
sales_parsed AS (
    SELECT topic, "partition", "offset", broker_time,
        CASE WHEN json_type(j, '$.sales_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sales_id') AS BIGINT) END AS sales_id,
        CASE WHEN json_type(j, '$.employee_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.employee_id') AS BIGINT) END AS employee_id,
        CASE WHEN json_type(j, '$.region_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.region_id') AS INTEGER) END AS region_id,
        CASE WHEN json_type(j, '$.product_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.product_id') AS INTEGER) END AS product_id,
        CASE WHEN json_type(j, '$.quantity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.quantity') AS INTEGER) END AS quantity,
        CASE WHEN json_type(j, '$.sales_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.sales_amount') AS BIGINT) END AS amount,
        CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.event_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_time,
        CASE WHEN json_type(j, '$.ingestion_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ingestion_time
    FROM sales_src
),
expenses_src AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time, "key",
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM expense_messages
),
expenses_parsed AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_time,
        CASE WHEN json_type(j, '$.expense_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.expense_id') AS BIGINT) END AS expense_id,
        CASE WHEN json_type(j, '$.employee_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.employee_id') AS BIGINT) END AS employee_id,
        CASE WHEN json_type(j, '$.region_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.region_id') AS INTEGER) END AS region_id,
        CASE WHEN json_type(j, '$.expense_type') = 'VARCHAR' THEN json_extract_string(j, '$.expense_type') END AS expense_type,
        CASE WHEN json_type(j, '$.expense_amount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.expense_amount') AS BIGINT) END AS expense_amount,
        CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.event_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_time,
        CASE WHEN json_type(j, '$.ingestion_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ingestion_time
    FROM expenses_src
),
regions_src AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM region_messages
),
regions_parsed AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_time,
        CASE WHEN json_type(j, '$.region_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.region_id') AS INTEGER) END AS region_id,
        CASE WHEN json_type(j, '$.region_name') = 'VARCHAR' THEN json_extract_string(j, '$.region_name') END AS region_name,
        CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.event_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_time,
        CASE WHEN json_type(j, '$.ingestion_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ingestion_time
    FROM regions_src
),
employees_src AS (
    SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS broker_time, decode(value) AS payload,
           CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                THEN decode(value) END AS j
    FROM employee_messages
),
employees_parsed AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", broker_time, payload,
        CASE WHEN json_type(j, '$.employee_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '$.employee_id') AS BIGINT) END AS employee_id,
        CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN json_extract(j, '$.after') END AS aft,
        CASE WHEN json_type(j, '$.operation') = 'VARCHAR' THEN json_extract_string(j, '$.operation') END AS operation,
        CASE WHEN json_type(j, '$.event_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.event_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS event_time,
        CASE WHEN json_type(j, '$.ingestion_time') = 'VARCHAR' THEN try_strptime(json_extract_string(j, '$.ingestion_time'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END AS ingestion_time
    FROM employees_src
),
employees_flat AS (
    SELECT *,
        CASE WHEN json_type(aft, '$.employee_name') = 'VARCHAR' THEN json_extract_string(aft, '$.employee_name') END AS after_employee_name,
        CASE WHEN json_type(aft, '$.role') = 'VARCHAR' THEN json_extract_string(aft, '$.role') END AS after_role,
        CASE WHEN json_type(aft, '$.department') = 'VARCHAR' THEN json_extract_string(aft, '$.department') END AS after_department,
        CASE WHEN json_type(aft, '$.region_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(aft, '$.region_id') AS INTEGER) END AS after_region_id,
        CASE WHEN json_type(aft, '$.joining_date') = 'VARCHAR' THEN CAST(try_strptime(json_extract_string(aft, '$.joining_date'), '%Y-%m-%d') AS DATE) END AS after_joining_date,
        CASE WHEN json_type(aft, '$.salary') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(aft, '$.salary') AS BIGINT) END AS after_salary
    FROM employees_parsed
),
region_dim AS (
    SELECT DISTINCT ON (region_id) region_id, region_name
    FROM regions_parsed
    WHERE region_id IS NOT NULL
    ORDER BY region_id, event_time DESC NULLS LAST, ingestion_time DESC NULLS LAST, broker_time DESC NULLS LAST
),
sales_one_per_id AS (
    SELECT DISTINCT ON (sales_id) sales_id, employee_id, region_id, product_id, quantity, amount, event_time, ingestion_time
    FROM sales_parsed
    ORDER BY sales_id, "offset"
),
clean_sales AS (
    SELECT *, CAST(event_time AS DATE) AS event_date
    FROM sales_one_per_id
    WHERE sales_id IS NOT NULL AND employee_id IS NOT NULL AND region_id IS NOT NULL
      AND quantity IS NOT NULL AND amount IS NOT NULL AND amount >= 0
),
clean_expenses AS (
    SELECT *, CAST(event_time AS DATE) AS event_date
    FROM expenses_parsed
    WHERE employee_id IS NOT NULL AND region_id IS NOT NULL AND expense_type IS NOT NULL
      AND expense_amount IS NOT NULL AND expense_amount >= 0
),

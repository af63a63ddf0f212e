-- Every raw row as `raw`, beside its typed values and its standard faults.
WITH stripped AS (
    SELECT
        raw,
        regexp_extract(
            trim("timestamp", e' \t\n\f\r' || chr(11)),
            '^(\d{4,6})(?:-(\d\d?)(?:-(\d\d?)(?:[T ](\d\d?)(?::(\d\d?)(?::(\d\d?)(?:\.(\d+))?'
            || '(?: ?(?:([A-Z][\w/+-]*)|([+-])(\d\d)(?::?(\d\d))?))?)?)?)?)?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'zone', 'sign', 'off_h', 'off_mi']
        ) AS t,
        trim(customer_id, e' \t\n\f\r' || chr(11)) AS customer_text,
        trim(quantity, e' \t\n\f\r' || chr(11)) AS quantity_text,
        lower(trim(amount, e' \t\n\f\r' || chr(11))) AS amount_text
    FROM raw_transactions AS raw
),
numbers AS (
    SELECT
        *,
        CASE WHEN t.y <> '' AND ('0' || t.h)::INT < 24 AND ('0' || t.s)::INT < 60 THEN
            try(make_timestamp(
                t.y::INT,
                coalesce(nullif(t.mo, ''), '1')::INT,
                coalesce(nullif(t.d, ''), '1')::INT,
                ('0' || t.h)::INT, ('0' || t.mi)::INT, ('0' || t.s)::INT
            )) + to_microseconds(left(t.fraction || '000000', 6)::INT)
        END AS local_time,
        t.zone IN (SELECT name FROM pg_timezone_names()) AS has_named_zone,
        ('0' || t.off_h)::INT * 60 + ('0' || t.off_mi)::INT AS offset_minutes,
        CASE
            WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?')
                THEN try_cast(rtrim(amount_text, 'df') AS DOUBLE)
            WHEN regexp_full_match(amount_text, 'nan|[+-]?inf(inity)?')
                THEN amount_text::DOUBLE
        END AS unrounded
    FROM stripped
)
SELECT
    raw,
    raw.feed_date AS feed_date,
    raw.transaction_id AS transaction_id,
    CASE
        WHEN has_named_zone THEN timezone('UTC', timezone(t.zone, local_time))
        WHEN t.zone IN ('', 'Z') AND offset_minutes <= 18 * 60 AND ('0' || t.off_mi)::INT < 60
            THEN local_time - to_minutes(if(t.sign = '-', -1, 1) * offset_minutes)
    END AS event_timestamp,
    event_timestamp::DATE AS event_date,
    CASE WHEN regexp_full_match(customer_text, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(regexp_replace(customer_text, '^([+-]?)(\d*).*', '\10\2') AS INT)
    END AS customer_id,
    trim(raw.region, ' ') AS region,
    coalesce(try_cast(unrounded::VARCHAR AS DECIMAL(38, 2))::VARCHAR::DOUBLE, unrounded) AS amount,
    CASE WHEN regexp_full_match(quantity_text, '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(regexp_replace(quantity_text, '^([+-]?)(\d*).*', '\10\2') AS INT)
    END AS quantity,
    trim(raw.category, ' ') AS category,
    lower(trim(raw.status, ' ')) AS status,
    coalesce(trim(raw.transaction_id, ' '), '') = '' AS id_is_missing,
    coalesce(unrounded < 0, false) AS amount_is_negative,
    concat_ws(
        '; ',
        CASE WHEN id_is_missing THEN 'missing_transaction_id' END,
        CASE WHEN amount_is_negative THEN 'negative_amount' END
    ) AS error_reason
FROM numbers

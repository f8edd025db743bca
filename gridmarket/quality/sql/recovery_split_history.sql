WITH kept AS (
    FROM ancillary_recovery_split
    WHERE effectivedate IS NOT NULL AND service IS NOT NULL AND paymenttype IS NOT NULL AND isfinite(customer_portion)
    QUALIFY row_number() OVER (
        PARTITION BY service, paymenttype, effectivedate
        ORDER BY versionno DESC NULLS LAST, lastchanged DESC NULLS LAST, customer_portion DESC
    ) = 1
), changes AS (
    FROM kept
    QUALIFY customer_portion
        IS DISTINCT FROM lag(customer_portion) OVER (PARTITION BY service, paymenttype ORDER BY effectivedate)
)
SELECT service, paymenttype, effectivedate AS valid_from,
       lead(effectivedate) OVER (PARTITION BY service, paymenttype ORDER BY effectivedate) AS valid_to, customer_portion
FROM changes

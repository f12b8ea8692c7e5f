SELECT
    (SELECT count(*) FROM bronze_transactions) AS bronze_rows,
    (SELECT count(*) FROM quarantine_transactions) AS quarantined_rows,
    (SELECT count(*) FROM transactions_lost_in_typing) AS lost_rows,
    (SELECT count(*) FROM silver_transactions) AS silver_rows,
    (SELECT count(*) FROM orphan_transactions) AS orphan_rows,
    (SELECT coalesce(sum(extra_rows), 0)::BIGINT FROM fact_fan_out_audit) AS fan_out_rows,
    (SELECT count(*) FROM gold_transactions) AS gold_rows

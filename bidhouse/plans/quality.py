"""Data quality rules for the buyers, transactions and sales feeds."""

from bidhouse.operators.rules import RuleSet

# Buyers that fail any of these rules are quarantined instead of loaded into silver.
BUYER_RULES = RuleSet(
    {
        "valid_id": "id IS NOT NULL",
        "valid_name": "name IS NOT NULL",
        "valid_username": "username IS NOT NULL",
        "valid_email": "email IS NOT NULL AND email LIKE '%@%'",
    }
)

# Quarantine checks raw strings while silver checks cast values, so a transaction with a non-null,
# non-numeric amount ends up in neither table. `bidhouse.audits.losses` accounts for those rows.
TRANSACTION_RULES = RuleSet(
    {
        "valid_transaction": "transaction IS NOT NULL",
        "valid_transactioner": "transactioner IS NOT NULL",
    }
)

# Evaluated after casting. A single violation blocks publishing of the sales tables.
SALE_RULES = RuleSet(
    {
        "valid_salesid": "sales_id IS NOT NULL",
        "valid_sales_type": "sales_type IS NOT NULL",
    }
)

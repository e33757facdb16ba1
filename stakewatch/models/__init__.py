"""Models trained on transactions: amount tiers, user segments and fraud scores."""

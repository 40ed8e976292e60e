"""Identity resolution across transactions, accounts and customer dimension records."""

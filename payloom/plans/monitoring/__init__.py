"""Rules that flag payments, payers and payees for review, and their supporting activity tables."""

"""Models trained on the silver table.

Each model first aggregates its training rows into counts in one distributed pass. It is then fitted
on those counts, so the cost of fitting does not grow with the number of transactions.
"""

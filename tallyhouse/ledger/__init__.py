"""Analytics over a log of attempted calls on many companies' share ledgers.

The log does not record which calls succeeded. Roles, votes and operator approvals do not depend on
balances, so ``calls``, ``governance`` and ``audit`` resolve them with joins and aggregations. Only
share balance checks need sequential processing, which ``settlement`` handles.
"""

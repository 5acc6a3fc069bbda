"""Accounting logic implemented as DataFrame transformations.

A *posting* is a bank statement line and a *credit* is a posting for incoming funds. An *entry* is
a row in the company's register. ``posting_id`` and ``entry_id`` identify them and act as
tiebreakers for equal timestamps. They are integers, though exact matching and the reports accept
any sortable type.
"""

"""Order billing analyses and invoice audit checks.

An invoice row relates to an order in two ways, which can disagree: its reference encodes an order
(the *referenced* order), and an order line is *linked* to it by the foreign key
``(inv_seq, inv_reference)``. Each job documents which relationship it uses.
"""

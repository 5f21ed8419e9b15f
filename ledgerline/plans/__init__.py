"""The retail-banking lakehouse jobs, composed from ledgerline's operators.

Feeds land raw; bronze loads them with key checks and merges; silver types,
cleans and keeps history; a quality gate guards gold reports. Code values in
the data (``CONCLUIDA``, ``ativo`` ...) are Portuguese and kept as they are.
"""

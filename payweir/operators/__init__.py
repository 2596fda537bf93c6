"""Payment analytics implemented as DataFrame transformations.

Operators neither read nor publish tables. Several scan their input more than once; pass those a
stored table, or the result of :func:`payweir.workspace.materialize`, rather than a long query plan.
"""

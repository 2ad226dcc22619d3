"""Metagame reports built from the views in ``plans.metagame``.

Window functions are only used on partitions whose size is bounded by the calendar or the card catalog. Totals and
ranks over archetypes or players, which grow with the data, use the aggregation helpers in ``operators.relational``.
"""

"""Business logic, implemented as lazy DataFrame transformations.

Each package's ``queries`` module applies them to a warehouse through functions that take ``(spark, location)``.
"""

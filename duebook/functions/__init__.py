"""Business rules and text formats shared by all operators.

Most are Column expressions. Rules applied to dozens of fields at once take and return SQL strings
instead, which need a single JVM call where the equivalent Column expressions would need thousands.
"""

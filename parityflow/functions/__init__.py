"""Column expressions: UTF-8 text, strict JSON binding, dates, ages, encoding."""

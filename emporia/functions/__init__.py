"""Column helpers shared by the operators: UTC calendar, exact money, ordering, draws."""

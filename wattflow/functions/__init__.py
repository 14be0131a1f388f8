"""Column expressions shared by the operators: civil time, money, codes, ids."""

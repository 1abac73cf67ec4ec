"""Exploratory and revenue analyses of an online shop's invoice lines."""

"""wattflow: electricity metering and billing analytics on Spark.

The package turns a grid operator's contract events, meter readings, billed
energy, network invoices and service cases into calendar-month billing data:
subscription periods, energy per tariff register, network charges, taxes,
invoice reconciliation, consumption estimates and data-quality audits.

Every operator is a plain function from DataFrames to a DataFrame; rules and
dates are arguments, and nothing is collected to the driver.
"""

__version__ = "0.1.0"

"""loanlens: monthly cohort analytics for consumer-loan portfolios on Spark."""

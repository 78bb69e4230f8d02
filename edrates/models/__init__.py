"""Model fitting on Spark: the rows stay on the executors.

Each fitting pass is one Spark job.  Every task turns its rows into design
rows and reduces them to the weighted cross-products ``X'WX``, ``X'Wz`` and the
likelihood sums; only those p x p numbers are combined and reach the driver,
which solves for the next coefficients.  Driver memory grows with the square
of the number of coefficients, never with the number of rows.
"""

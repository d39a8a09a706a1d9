"""DataFrame transformations that implement the settlement's business rules and reports."""

SELECT *, CAST(length(body) AS INTEGER) AS body_length FROM response_bodies

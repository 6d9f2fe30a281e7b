-- The US EPA bands for PM2.5, and a flat one above them. A concentration that rounds into [low, edge]
-- scores slope * (concentration - low) + base; high only keeps infinity and NaN out of that product.
SELECT low::DOUBLE AS low, edge::DOUBLE AS edge, 999::DOUBLE AS high,
       (top - base) / (edge::DOUBLE - low::DOUBLE) AS slope, base
FROM (VALUES (0.0, 12.0, 0, 50), (12.1, 35.4, 51, 100), (35.5, 55.4, 101, 150), (55.5, 150.4, 151, 200),
             (150.5, 250.4, 201, 300), (250.5, 350.4, 301, 400), (350.5, 500.4, 401, 500),
             (500.5, 999.0, 500, 500)) AS bands (low, edge, base, top)

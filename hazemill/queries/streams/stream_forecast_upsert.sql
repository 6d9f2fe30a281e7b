-- uses: merged_forecast_arrivals
SELECT * FROM merged_forecast_arrivals

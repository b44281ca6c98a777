SELECT * FROM screening WHERE screening_date IS NULL OR screening_date >= DATE '2017-01-01'

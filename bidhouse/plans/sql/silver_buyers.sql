SELECT * FROM bronze_buyers WHERE COLUMNS(*) IS NOT NULL AND contains(email, '@')

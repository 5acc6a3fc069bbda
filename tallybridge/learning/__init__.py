"""Models trained on accounting data: fee schedules, forecasts, classifiers and client segments."""
